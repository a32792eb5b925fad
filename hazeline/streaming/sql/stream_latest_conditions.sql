-- uses: stg_hourly, aqi_scale
SELECT DISTINCT ON (station_id) station_id, observed_at, ingested_at, us_aqi, pm2_5,
       label AS aqi_category
FROM stg_hourly JOIN aqi_scale ON us_aqi > above AND us_aqi <= up_to
ORDER BY observed_at DESC, ingested_at DESC, us_aqi DESC, pm2_5 DESC NULLS LAST
