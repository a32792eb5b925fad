-- uses: stg_hourly
SELECT city_id, station_id, strftime(observed_at, '%Y-%m-%dT%H:%M') AS timestamp,
       COLUMNS([
           'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone',
           'us_aqi', 'european_aqi'
       ]), hour(observed_at)::INT AS hour, observed_at::DATE AS date,
       ingested_at, count(*) OVER (PARTITION BY city_id, station_id, observed_at) AS copies
FROM stg_hourly
QUALIFY 1 = row_number() OVER (
    PARTITION BY city_id, station_id, observed_at
    ORDER BY ingested_at DESC, pm10 DESC NULLS LAST, pm2_5 DESC NULLS LAST,
             carbon_monoxide DESC NULLS LAST, nitrogen_dioxide DESC NULLS LAST,
             sulphur_dioxide DESC NULLS LAST, ozone DESC NULLS LAST,
             us_aqi DESC NULLS LAST, european_aqi DESC NULLS LAST)
