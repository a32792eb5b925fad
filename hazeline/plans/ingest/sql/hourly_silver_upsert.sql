-- uses: accepted_uploads
WITH updates AS (
    SELECT * EXCLUDE (landed_at, file_id)
    FROM accepted_uploads
    WHERE date IS NOT NULL AND timestamp LIKE '____-__-__T__:__'
    QUALIFY 1 = row_number() OVER (PARTITION BY station_id, timestamp
                                   ORDER BY landed_at DESC, file_id DESC)
)
SELECT *, 'replaced' AS action FROM updates SEMI JOIN raw_hourly USING (station_id, timestamp)
UNION ALL
SELECT *, 'inserted' FROM updates ANTI JOIN raw_hourly USING (station_id, timestamp)
UNION ALL
SELECT * EXCLUDE (ingested_at), 'kept' FROM raw_hourly
           ANTI JOIN updates USING (station_id, timestamp)
