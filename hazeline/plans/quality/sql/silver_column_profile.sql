WITH measures AS (
    SELECT 'raw_hourly' AS source, column_name
    FROM (DESCRIBE raw_hourly) WHERE column_type = 'DOUBLE'
    UNION ALL
    SELECT 'raw_historical', column_name FROM (DESCRIBE raw_historical) WHERE column_type = 'DOUBLE'
), cells AS (
    SELECT 'raw_hourly' AS source, column_name, value
    FROM raw_hourly UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        COLUMNS(* EXCLUDE (city_id, station_id, timestamp, hour, ingested_at, date))))
    UNION ALL
    SELECT 'raw_historical', column_name, value
    FROM raw_historical UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        COLUMNS(* EXCLUDE (city_id, date, ingested_at))))
)
SELECT source, column_name, count(cells.source) AS row_count,
       count(cells.source) - count(value) AS null_count,
       count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
       count(*) FILTER (isfinite(value) AND value < 0) AS negative_count,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM measures LEFT JOIN cells USING (source, column_name)
GROUP BY 1, 2
