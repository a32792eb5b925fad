-- uses: parsed_archive_lines
WITH texts AS (
    UNPIVOT archive_rows ON COLUMNS(* EXCLUDE (line_id, city_id)) INTO NAME column_name VALUE text
), parsed AS (
    UNPIVOT (SELECT line_id, COLUMNS(* EXCLUDE (line_id, city_id))::VARCHAR
        FROM parsed_archive_lines)
    ON COLUMNS(* EXCLUDE (line_id)) INTO NAME column_name VALUE result
), fields AS (
    FROM texts LEFT JOIN parsed USING (line_id, column_name)
), commonest AS (
    SELECT DISTINCT ON (column_name) column_name, text AS top_lost_text, count(*) AS copies
    FROM fields WHERE result IS NULL
    GROUP BY column_name, text
    ORDER BY copies DESC, text
)
SELECT column_name, (SELECT count(*) FROM archive_rows) - count(text) AS null_count,
       count(result) AS parsed_count, count(text) - count(result) AS lost_count,
       top_lost_text, coalesce(copies, 0) AS top_lost_count
FROM (SELECT column_name FROM (DESCRIBE archive_rows) WHERE column_type = 'VARCHAR')
LEFT JOIN fields USING (column_name)
LEFT JOIN commonest USING (column_name)
GROUP BY column_name, top_lost_text, copies
