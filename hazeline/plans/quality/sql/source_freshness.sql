WITH checks AS (
    SELECT unnest(['2025-03-17 00:00:00+00', '2025-03-17 02:00:00+00',
                   '2025-03-17 06:00:00+00']::TIMESTAMPTZ[]) AS checked_at,
           (SELECT max(ingested_at) FROM raw_hourly) AS max_loaded_at
)
SELECT *, (epoch_us(checked_at) - epoch_us(max_loaded_at)) / 1e6 AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 6 * 3600 THEN 'error'
            WHEN age_seconds > 2 * 3600 THEN 'warn'
            ELSE 'pass' END AS status
FROM checks
