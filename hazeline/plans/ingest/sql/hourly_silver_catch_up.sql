-- uses: accepted_uploads
SELECT * EXCLUDE (landed_at, file_id), file_id
FROM accepted_uploads ANTI JOIN raw_hourly USING (station_id, timestamp)
WHERE date IS NOT NULL AND timestamp LIKE '____-__-__T__:__'
QUALIFY 1 = row_number() OVER (PARTITION BY station_id, timestamp ORDER BY landed_at, file_id)
