-- uses: uploaded_records
WITH starts AS (
    SELECT strptime(run_date || run_hour, '%Y-%m-%d%H') AS run_start FROM bronze_hourly
), expected AS (
    SELECT strftime(run_start, '%Y-%m-%d') AS run_date, strftime(run_start, '%H') AS run_hour
    FROM (SELECT unnest(generate_series(min(run_start), max(run_start), INTERVAL 1 HOUR))
        AS run_start
          FROM starts)
)
SELECT run_date, run_hour, count(file_id) AS files, count(record) AS row_count,
       count(record) - count(us_aqi) AS null_aqi_count,
       CASE WHEN count(record) = 0 THEN 'empty'
            WHEN count(us_aqi) = 0 THEN 'all_aqi_null'
            ELSE 'pass' END AS verdict
FROM expected LEFT JOIN uploaded_records USING (run_date, run_hour)
GROUP BY 1, 2
