-- uses: stg_hourly
WITH unhealthy AS (
    SELECT *, observed_at - lag(observed_at) OVER (PARTITION BY city_id ORDER BY observed_at)
               AS pause
    FROM stg_hourly WHERE us_aqi > 150
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 2 HOURS)
                  OVER (PARTITION BY city_id ORDER BY observed_at) AS alert
    FROM unhealthy
)
SELECT city_id, min(observed_at) AS started_at, max(observed_at) AS last_seen_at,
       count(*) AS readings, max(us_aqi) AS peak_us_aqi
FROM numbered
GROUP BY city_id, alert
