SELECT city_id, try_strptime(date, '%Y-%m-%d')::DATE AS observed_at,
       CASE WHEN isfinite(COLUMNS([
           'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone',
           'us_aqi', 'european_aqi'
       ]))
           THEN COLUMNS([
               'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone',
               'us_aqi', 'european_aqi'
           ]) END
FROM raw_historical
WHERE strftime(observed_at, '%Y-%m-%d') = date AND year(observed_at) > 0
