SELECT station_id, stations.city_id AS registered_city_id, raw_hourly.city_id AS loaded_city_id,
       count(ingested_at) AS row_count, max(ingested_at) AS max_loaded_at,
       CASE WHEN raw_hourly.city_id IS NULL THEN 'never_loaded'
            WHEN stations.city_id IS NULL THEN 'unregistered'
            WHEN stations.city_id <> raw_hourly.city_id THEN 'other_city'
            ELSE 'ok' END AS finding
FROM stations FULL JOIN raw_hourly USING (station_id)
GROUP BY 1, 2, 3
