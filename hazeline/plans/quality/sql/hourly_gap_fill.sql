-- uses: stg_hourly
WITH observed AS (
    SELECT station_id, date_trunc('hour', observed_at) AS hour_start, avg(pm2_5) AS value
    FROM stg_hourly WHERE pm2_5 >= 0 GROUP BY 1, 2
), grid AS (
    SELECT station_id,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM observed GROUP BY 1
), framed AS (
    SELECT grid.*, earlier.value AS earlier_value, later.value AS later_value,
           date_diff('hour', earlier.hour_start, grid.hour_start) AS step,
           date_diff('hour', earlier.hour_start, later.hour_start) AS span
    FROM grid
    ASOF JOIN observed AS earlier
        ON grid.station_id = earlier.station_id AND grid.hour_start >= earlier.hour_start
    ASOF JOIN observed AS later
        ON grid.station_id = later.station_id AND grid.hour_start <= later.hour_start
)
SELECT station_id, hour_start,
       CASE WHEN span = 0 THEN earlier_value
            WHEN span <= 7 THEN (earlier_value * (span - step) + later_value * step) / span
            END AS pm2_5,
       CASE WHEN span = 0 THEN 'observed' WHEN span <= 7 THEN 'interpolated' ELSE 'missing'
            END AS origin
FROM framed
