-- uses: fetched_answers, land_api_payloads
WITH files AS (
    SELECT fetch_id, city_id, station_id, strftime(run_start, '%Y-%m-%d') AS run_date,
           strftime(run_start, '%H') AS run_hour, fetched_at, answer IS NOT NULL AS is_object,
           coalesce(json_type(answer, '$.current') = 'OBJECT', false) AS has_current
    FROM fetched_answers
), judged AS (
    SELECT fetch_id, city_id, station_id, run_date, run_hour,
           CASE WHEN NOT is_object THEN 'unreadable'
                WHEN NOT has_current THEN 'no_current'
                WHEN row_number() OVER latest_first = 1 THEN 'landed'
                ELSE 'superseded' END AS outcome
    FROM files
    WINDOW latest_first AS (PARTITION BY station_id, run_date, run_hour, has_current
                            ORDER BY fetched_at DESC, fetch_id DESC)
)
SELECT judged.*, record.* EXCLUDE (station_id, run_date, run_hour, city_id, ingested_at, outcome)
FROM judged LEFT JOIN (SELECT *, 'landed' AS outcome FROM land_api_payloads) AS record
    USING (station_id, run_date, run_hour, outcome)
