-- uses: stg_hourly
WITH hours AS (
    SELECT station_id, date_trunc('hour', observed_at) AS hour_start, avg(ozone) AS value
    FROM stg_hourly WHERE ozone >= 0 GROUP BY 1, 2
), windows AS (
    SELECT station_id, hour_start + to_hours(age) AS last_hour, avg(value) AS mean
    FROM (SELECT *, unnest(range(8)) AS age FROM hours)
    GROUP BY 1, 2 HAVING count(*) >= 6
), days AS (
    SELECT station_id, last_hour::DATE AS observed_on, count(*)::INT AS windows,
           max(mean) AS max_8h_mean
    FROM windows GROUP BY 1, 2
)
SELECT *, CASE WHEN round(max_8h_mean, 6) > 100 THEN true WHEN windows >= 18 THEN false
               END AS over_limit
FROM days
