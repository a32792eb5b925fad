-- uses: stg_hourly
WITH peaks AS (
    SELECT station_id, date_trunc('hour', observed_at) AS hour_start, max(pm2_5) AS pm2_5
    FROM stg_hourly WHERE pm2_5 IS NOT NULL GROUP BY 1, 2
), marked AS (
    SELECT *, pm2_5 <> lag(pm2_5) OVER series
              OR hour_start <> lag(hour_start) OVER series + INTERVAL 1 HOUR AS breaks
    FROM peaks
    WINDOW series AS (PARTITION BY station_id ORDER BY hour_start)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY station_id ORDER BY hour_start) AS run
    FROM marked
)
SELECT station_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*)::INT AS hours, pm2_5
FROM numbered
GROUP BY station_id, run, pm2_5
HAVING count(*) >= 6
