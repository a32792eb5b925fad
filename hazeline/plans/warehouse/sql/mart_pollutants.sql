-- uses: stg_historical, stg_hourly
SELECT * EXCLUDE (us_aqi, european_aqi) FROM stg_historical
UNION ALL
SELECT city_id, observed_at::DATE,
       round(avg(COLUMNS([
           'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone'
       ]))::DECIMAL(30, 6), 2)::DOUBLE
FROM stg_hourly
GROUP BY 1, 2
