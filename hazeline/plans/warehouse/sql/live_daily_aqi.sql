-- uses: stg_hourly
SELECT city_id, observed_at::DATE AS observed_at,
       avg(us_aqi) AS us_aqi, avg(european_aqi) AS european_aqi
FROM stg_hourly
GROUP BY 1, 2
