-- uses: mart_daily_aqi
SELECT city_id, aqi_category, count(*) AS row_count,
       min(observed_at) AS first_day, max(observed_at) AS last_day
FROM mart_daily_aqi
WHERE aqi_category NOT IN (SELECT label FROM aqi_scale)
GROUP BY 1, 2
