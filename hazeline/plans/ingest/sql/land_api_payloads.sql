-- uses: fetched_answers
WITH texts AS (
    SELECT station_id, strftime(run_start, '%Y-%m-%d') AS run_date,
           strftime(run_start, '%H') AS run_hour, city_id, fetched_at AS ingested_at,
           answer ->> '$.current.time' AS observed_at,
           answer ->> '$.latitude' AS latitude,
           answer ->> '$.longitude' AS longitude,
           answer ->> '$.current.pm10' AS pm10,
           answer ->> '$.current.pm2_5' AS pm2_5,
           answer ->> '$.current.carbon_monoxide' AS carbon_monoxide,
           answer ->> '$.current.nitrogen_dioxide' AS nitrogen_dioxide,
           answer ->> '$.current.sulphur_dioxide' AS sulphur_dioxide,
           answer ->> '$.current.ozone' AS ozone,
           answer ->> '$.current.us_aqi' AS us_aqi,
           answer ->> '$.current.european_aqi' AS european_aqi
    FROM fetched_answers
    WHERE json_type(answer, '$.current') = 'OBJECT'
    QUALIFY 1 = row_number() OVER (PARTITION BY station_id, run_date, run_hour
                                   ORDER BY fetched_at DESC, fetch_id DESC)
)
SELECT station_id, run_date, run_hour, city_id, ingested_at, observed_at,
       try_cast(regexp_extract(COLUMNS([
           'latitude', 'longitude', 'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide',
           'sulphur_dioxide', 'ozone', 'us_aqi', 'european_aqi'
       ]),
                               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
FROM texts
