-- uses: uploaded_records
WITH valid AS (
    SELECT run_date, record, count(*) OVER (PARTITION BY run_date) AS valid_files
    FROM uploaded_records WHERE record IS NOT NULL
)
SELECT run_date, entry.key AS field,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(entry.type)
            WHEN regexp_full_match(entry.value::VARCHAR, '-?\d+') THEN 'integer'
            ELSE 'decimal' END AS json_type,
       count(*) AS files, count(*) / max(valid_files) AS share
FROM valid, json_each(record) AS entry
GROUP BY 1, 2, 3
