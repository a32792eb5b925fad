-- uses: stg_hourly
SELECT city_id, isodow(observed_at)::INT AS weekday, hour(observed_at)::INT AS hour,
       count(*) AS readings,
       avg(us_aqi) FILTER (us_aqi >= 0) AS mean_us_aqi,
       avg(pm2_5) FILTER (pm2_5 >= 0) AS mean_pm2_5,
       avg(nitrogen_dioxide) FILTER (nitrogen_dioxide >= 0) AS mean_nitrogen_dioxide,
       avg(ozone) FILTER (ozone >= 0) AS mean_ozone
FROM stg_hourly
GROUP BY 1, 2, 3
