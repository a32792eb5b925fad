-- uses: stg_historical, stg_hourly
WITH archive_days AS (
    SELECT city_id, observed_at, name AS measure, avg(value) AS archive
    FROM (UNPIVOT stg_historical ON COLUMNS([
        'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone',
        'us_aqi', 'european_aqi'
    ]))
    GROUP BY 1, 2, 3
), live_days AS (
    SELECT city_id, observed_at::DATE AS observed_at, name AS measure, avg(value) AS live
    FROM (UNPIVOT stg_hourly ON COLUMNS([
        'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone',
        'us_aqi', 'european_aqi'
    ]))
    GROUP BY 1, 2, 3
)
SELECT city_id, measure, count(*) AS shared_days, avg(archive) AS archive_mean,
       avg(live) AS live_mean, avg(abs(archive - live)) AS mean_abs_diff
FROM archive_days JOIN live_days USING (city_id, observed_at, measure)
GROUP BY 1, 2
