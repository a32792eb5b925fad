-- uses: parsed_archive_lines
WITH lines AS (
    SELECT city_id, date, list_count([*COLUMNS(* EXCLUDE (line_id, city_id, date))]) > 0 AS kept
    FROM parsed_archive_lines
)
SELECT city_id, count(kept) AS row_count, count(*) FILTER (NOT kept) AS all_null_count,
       count(*) FILTER (kept) AS kept_count, count(*) FILTER (kept AND date IS NULL)
           AS undated_count,
       if(count(kept) = 0, 'empty', 'pass') AS verdict
FROM cities FULL JOIN lines USING (city_id)
GROUP BY 1
