SELECT city_id, station_id, try_strptime(timestamp, '%Y-%m-%dT%H:%M') AS observed_at,
       pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone, us_aqi, european_aqi,
       date, hour, ingested_at
FROM raw_hourly
WHERE strftime(observed_at, '%Y-%m-%dT%H:%M') = timestamp AND year(observed_at) > 0
