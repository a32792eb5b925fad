-- uses: mart_daily_aqi
WITH polluted AS (
    SELECT *, observed_at - (row_number() OVER (PARTITION BY city_id ORDER BY observed_at))::INT
               AS run
    FROM mart_daily_aqi WHERE us_aqi > 100
)
SELECT city_id, min(observed_at) AS first_day, max(observed_at) AS last_day, count(*)::INT AS days,
       avg(us_aqi) AS mean_us_aqi, max(us_aqi) AS peak_us_aqi,
       first(observed_at ORDER BY us_aqi DESC, observed_at) AS peak_day
FROM polluted
GROUP BY city_id, run
HAVING count(*) >= 2
