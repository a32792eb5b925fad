-- uses: stg_hourly
WITH sorted AS (
    SELECT city_id, name AS pollutant, count(*) AS value_count, list(value ORDER BY value)
               AS ascending
    FROM (UNPIVOT stg_hourly ON COLUMNS([
        'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone'
    ]))
    WHERE value >= 0
    GROUP BY 1, 2
)
SELECT city_id, pollutant, value_count,
       ascending[ceil(value_count * 50 / 100)::BIGINT] AS p50,
       ascending[ceil(value_count * 90 / 100)::BIGINT] AS p90,
       ascending[ceil(value_count * 98 / 100)::BIGINT] AS p98,
       ascending[-1] AS max_value
FROM sorted
