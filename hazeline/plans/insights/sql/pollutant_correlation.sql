-- uses: stg_hourly
WITH cells AS MATERIALIZED (
    SELECT reading, city_id, pollutant, value
    FROM (SELECT row_number() OVER () AS reading, * FROM stg_hourly)
    UNPIVOT INCLUDE NULLS (value FOR pollutant IN (COLUMNS([
        'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone'
    ])))
), paired AS (
    SELECT a.city_id, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b,
           CASE WHEN a.value >= 0 AND b.value >= 0 THEN a.value END AS x,
           CASE WHEN a.value >= 0 AND b.value >= 0 THEN b.value END AS y
    FROM cells AS a JOIN cells AS b ON a.reading = b.reading AND a.pollutant < b.pollutant
)
SELECT city_id, pollutant_a, pollutant_b, count(x) AS pair_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM paired
GROUP BY 1, 2, 3
