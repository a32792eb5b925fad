-- uses: accepted_uploads
SELECT * EXCLUDE (landed_at, file_id) FROM accepted_uploads
