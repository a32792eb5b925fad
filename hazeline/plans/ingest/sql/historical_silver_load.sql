-- uses: parsed_archive_lines
SELECT * EXCLUDE (line_id)
FROM parsed_archive_lines
WHERE list_count([*COLUMNS(* EXCLUDE (line_id, city_id, date))]) > 0
