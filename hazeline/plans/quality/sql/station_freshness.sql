SELECT station_id, stations.city_id, max(ingested_at) AS max_loaded_at,
       (epoch_us(TIMESTAMPTZ '2025-03-17 00:00:00+00') - epoch_us(max_loaded_at)) / 1e6
           AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 6 * 3600 THEN 'error'
            WHEN age_seconds > 2 * 3600 THEN 'warn'
            ELSE 'pass' END AS status
FROM stations LEFT JOIN raw_hourly USING (station_id)
GROUP BY 1, 2
