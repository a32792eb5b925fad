-- uses: mart_daily_aqi, mart_pollutants
SELECT 'stg_hourly' AS model, 'observed_at' AS column_name, city_id, observed_at::DATE
           AS observed_on
FROM stg_hourly WHERE observed_at IS NULL
UNION ALL
SELECT 'stg_historical', 'observed_at', city_id, observed_at
FROM stg_historical WHERE observed_at IS NULL
UNION ALL
SELECT 'mart_daily_aqi', 'observed_at', city_id, observed_at
FROM mart_daily_aqi WHERE observed_at IS NULL
UNION ALL
SELECT 'mart_daily_aqi', 'us_aqi', city_id, observed_at
FROM mart_daily_aqi WHERE us_aqi IS NULL
UNION ALL
SELECT 'mart_pollutants', 'observed_at', city_id, observed_at
FROM mart_pollutants WHERE observed_at IS NULL
