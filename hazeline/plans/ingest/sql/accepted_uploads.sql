-- uses: uploaded_records
SELECT * EXCLUDE (record, run_date, run_hour)
FROM uploaded_records
WHERE record IS NOT NULL
QUALIFY count(us_aqi) OVER (PARTITION BY run_date, run_hour) > 0
