WITH pauses AS (
    SELECT city_id, ingested_at AS silent_from,
           lead(ingested_at) OVER (PARTITION BY city_id ORDER BY ingested_at) AS resumed_at,
           (epoch_us(coalesce(resumed_at, max(ingested_at) OVER ())) - epoch_us(ingested_at)) / 1e6
               AS silent_seconds
    FROM (SELECT DISTINCT city_id, ingested_at FROM raw_hourly)
)
SELECT *, if(silent_seconds > 6 * 3600, 'error', 'warn') AS status
FROM pauses
WHERE silent_seconds > 2 * 3600
