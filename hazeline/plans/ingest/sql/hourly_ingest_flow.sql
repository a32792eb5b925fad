-- uses: land_api_payloads
WITH accepted AS (
    SELECT *, try_strptime(regexp_extract(observed_at, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?$')
                               .replace('T', ' '),
                           ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS wall_time
    FROM land_api_payloads
    QUALIFY count(us_aqi) OVER (PARTITION BY run_date, run_hour) > 0
)
SELECT city_id, station_id, observed_at AS timestamp, COLUMNS([
           'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone',
           'us_aqi', 'european_aqi'
       ]),
       hour(wall_time)::INT AS hour, wall_time::DATE AS date
FROM accepted
