-- uses: uploaded_records
SELECT * EXCLUDE (record, run_date, run_hour, landed_at)
FROM uploaded_records
WHERE us_aqi IS NOT NULL
