-- uses: mart_daily_aqi
SELECT city_id, aqi_category, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share
FROM mart_daily_aqi
GROUP BY 1, 2
