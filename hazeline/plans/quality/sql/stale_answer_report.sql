-- uses: fetched_answers
WITH texts AS (
    SELECT station_id, run_start::DATE AS run_date, fetched_at,
           regexp_extract(answer ->> '$.current.time',
                          '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:[0-5]\d)?$') AS local_time,
           regexp_extract(answer ->> '$.utc_offset_seconds',
                          '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS utc_offset
    FROM fetched_answers WHERE json_type(answer, '$.current') = 'OBJECT'
), ages AS (
    SELECT *, floor(epoch(fetched_at)) + try_cast(utc_offset AS DOUBLE)
              - epoch(date_trunc('minute', try_cast(local_time AS TIMESTAMP))) AS age
    FROM texts
)
SELECT station_id, run_date, count(*) AS answers, count(*) - count(age) AS untimed,
       count(*) FILTER (age > 7200) AS stale, max(age) AS max_age_seconds
FROM ages
GROUP BY 1, 2
