-- uses: stg_hourly
WITH peaks AS (
    SELECT city_id, station_id, date_trunc('hour', observed_at) AS hour_start, max(pm2_5) AS pm2_5
    FROM stg_hourly WHERE pm2_5 IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, median(pm2_5) OVER peers AS city_median, count(*) OVER peers AS station_count
FROM peaks
WINDOW peers AS (PARTITION BY city_id, hour_start)
QUALIFY station_count >= 3 AND city_median > 0
    AND round(pm2_5 / nullif(city_median, 0), 6) NOT BETWEEN 0.5 AND 2
