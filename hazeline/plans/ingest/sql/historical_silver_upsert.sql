-- uses: parsed_archive_lines
WITH updates AS (
    SELECT * EXCLUDE (line_id)
    FROM parsed_archive_lines
    WHERE date IS NOT NULL AND list_count([*COLUMNS(* EXCLUDE (line_id, city_id, date))]) > 0
    QUALIFY line_id = max(line_id) OVER (PARTITION BY city_id, date)
), stored AS (
    SELECT city_id, date,
           CASE WHEN isfinite(COLUMNS(* EXCLUDE (city_id, date, ingested_at)))
                THEN COLUMNS(* EXCLUDE (city_id, date, ingested_at)) END
    FROM raw_historical
), differing AS (
    FROM stored EXCEPT FROM updates
)
SELECT *,
       CASE WHEN EXISTS (FROM differing WHERE city_id = updates.city_id AND date = updates.date)
                THEN 'revised'
            WHEN EXISTS (FROM stored WHERE city_id = updates.city_id AND date = updates.date)
                THEN 'unchanged'
            ELSE 'inserted' END AS action
FROM updates
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN updates USING (city_id, date)
