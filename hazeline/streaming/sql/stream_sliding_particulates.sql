-- uses: stg_hourly
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, observed_at) - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start
    FROM stg_hourly
)
SELECT city_id, window_start, count(*) AS readings,
       avg(pm2_5) FILTER (pm2_5 >= 0) AS mean_pm2_5, avg(pm10) FILTER (pm10 >= 0) AS mean_pm10,
       coalesce(round(mean_pm2_5, 6) > 15 OR round(mean_pm10, 6) > 45, false) AS over_threshold
FROM windowed
GROUP BY 1, 2
