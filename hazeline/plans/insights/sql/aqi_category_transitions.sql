-- uses: mart_daily_aqi
SELECT today.city_id, today.aqi_category AS from_category, tomorrow.aqi_category AS to_category,
       count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY today.city_id, today.aqi_category) AS share
FROM mart_daily_aqi AS today
JOIN mart_daily_aqi AS tomorrow
    ON today.city_id = tomorrow.city_id AND today.observed_at + 1 = tomorrow.observed_at
WHERE today.us_aqi IS NOT NULL AND tomorrow.us_aqi IS NOT NULL
GROUP BY 1, 2, 3
