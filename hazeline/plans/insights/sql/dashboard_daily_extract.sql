-- uses: mart_daily_aqi, mart_pollutants
SELECT city_id, observed_at, city_name, country, us_aqi, us_aqi_7d_avg, aqi_category,
       avg(pm2_5) AS pm2_5, avg(pm10) AS pm10
FROM mart_daily_aqi
FULL JOIN mart_pollutants USING (city_id, observed_at)
LEFT JOIN cities USING (city_id)
GROUP BY ALL
