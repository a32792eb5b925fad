-- uses: fetched_answers
WITH attempts AS (
    SELECT city_id, run_start::DATE AS run_date, (station_id, run_start) AS run, answer,
           coalesce(json_type(answer, '$.current') = 'OBJECT', false) AS worked,
           count(*) OVER same_run AS tries, bool_or(worked) OVER same_run AS landed
    FROM fetched_answers
    WINDOW same_run AS (PARTITION BY city_id, station_id, run_start)
)
SELECT city_id, run_date, count(*) AS fetches, count(*) - count(answer) AS unreadable,
       count(answer) FILTER (NOT worked) AS no_current, count(*) FILTER (worked) AS succeeded,
       count(DISTINCT run) AS runs, count(DISTINCT run) FILTER (tries > 1) AS retried_runs,
       count(DISTINCT run) FILTER (NOT landed) AS lost_runs
FROM attempts
GROUP BY 1, 2
