-- uses: stg_hourly
SELECT DISTINCT ON (city_id, station_id, observed_at) city_id, station_id, observed_at,
       count(*) OVER station_day AS station_count, avg(pm2_5) OVER station_day AS station_mean,
       count(*) OVER city_day AS city_count, avg(pm2_5) OVER city_day AS city_mean
FROM stg_hourly
WHERE pm2_5 >= 0
WINDOW station_day AS (PARTITION BY city_id, station_id ORDER BY observed_at
                       RANGE INTERVAL 1439 MINUTES PRECEDING),
       city_day AS (PARTITION BY city_id ORDER BY observed_at RANGE INTERVAL 1439 MINUTES PRECEDING)
