-- uses: not_null_failures, unique_failures, aqi_range_failures
-- uses: accepted_category_failures, negative_pollutant_failures
WITH models(node, row_count) AS (
    SELECT 'stg_hourly', count(*) FROM stg_hourly
    UNION ALL SELECT 'stg_historical', count(*) FROM stg_historical
    UNION ALL SELECT 'mart_daily_aqi', count(*) FROM mart_daily_aqi
    UNION ALL SELECT 'mart_pollutants', count(*) FROM mart_pollutants
), tests(node, row_count) AS (
    SELECT node || '.observed_at_not_null',
           (SELECT count(*) FROM not_null_failures WHERE model = node
               AND column_name = 'observed_at')
    FROM models
    UNION ALL
    SELECT node || '.observed_at_unique', (SELECT count(*) FROM unique_failures WHERE model = node)
    FROM models WHERE node LIKE 'mart%'
    UNION ALL
    SELECT 'mart_daily_aqi.us_aqi_not_null', count(*) FROM mart_daily_aqi WHERE us_aqi IS NULL
    UNION ALL
    SELECT 'mart_daily_aqi.aqi_range', count(*) FROM aqi_range_failures
    UNION ALL
    SELECT 'mart_daily_aqi.category_accepted', count(DISTINCT aqi_category)
    FROM accepted_category_failures
    UNION ALL
    SELECT 'mart_pollutants.non_negative', count(*) FROM negative_pollutant_failures
)
SELECT node, 'success' AS status, row_count FROM models
UNION ALL
SELECT node, if(row_count > 0, 'fail', 'pass'), row_count FROM tests
