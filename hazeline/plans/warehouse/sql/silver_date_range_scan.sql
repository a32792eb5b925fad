SELECT city_id, date, count(*) AS row_count, count(*) - count(us_aqi) AS null_aqi_count,
       avg(us_aqi) AS mean_us_aqi, max(pm2_5) AS max_pm2_5
FROM raw_hourly
WHERE date BETWEEN DATE '2025-03-03' AND DATE '2025-03-09'
GROUP BY 1, 2
