-- uses: stg_hourly
SELECT DISTINCT * EXCLUDE (date, hour, ingested_at) FROM stg_hourly
