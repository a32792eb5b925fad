WITH documents AS (
    SELECT * EXCLUDE (body),
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON
               AS record
    FROM bronze_hourly
), texts AS (
    SELECT *,
           record ->> 'observed_at' AS timestamp,
           record ->> 'pm10' AS pm10,
           record ->> 'pm2_5' AS pm2_5,
           record ->> 'carbon_monoxide' AS carbon_monoxide,
           record ->> 'nitrogen_dioxide' AS nitrogen_dioxide,
           record ->> 'sulphur_dioxide' AS sulphur_dioxide,
           record ->> 'ozone' AS ozone,
           record ->> 'us_aqi' AS us_aqi,
           record ->> 'european_aqi' AS european_aqi,
           try_strptime(regexp_extract(timestamp, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?$')
                            .replace('T', ' '),
                        ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS wall_time
    FROM documents
)
SELECT record, run_date, run_hour, landed_at, file_id, city_id, station_id, timestamp,
       try_cast(regexp_extract(COLUMNS([
           'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone',
           'us_aqi', 'european_aqi'
       ]),
                               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE),
       hour(wall_time)::INT AS hour, wall_time::DATE AS date
FROM texts
