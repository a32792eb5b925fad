SELECT * EXCLUDE (ingested_at), ingested_at
FROM raw_hourly
ORDER BY ingested_at DESC, city_id, station_id, timestamp NULLS FIRST,
         pm10 NULLS FIRST, pm2_5 NULLS FIRST, carbon_monoxide NULLS FIRST,
         nitrogen_dioxide NULLS FIRST, sulphur_dioxide NULLS FIRST, ozone NULLS FIRST,
         us_aqi NULLS FIRST, european_aqi NULLS FIRST, hour NULLS FIRST, date NULLS FIRST
LIMIT 5
