-- uses: stg_hourly
WITH station_days AS (
    SELECT city_id, station_id, observed_at::DATE AS day, avg(ln(pm2_5)) AS level
    FROM stg_hourly WHERE pm2_5 > 0 GROUP BY 1, 2, 3
), departures AS (
    SELECT city_id, own.station_id, day, avg(own.level - peer.level) AS departure
    FROM station_days AS own JOIN station_days AS peer USING (city_id, day)
    WHERE own.station_id <> peer.station_id
    GROUP BY 1, 2, 3 HAVING count(*) >= 2
), splits AS (
    SELECT city_id, station_id, split.day AS shifted_on, other.departure,
           (other.day >= split.day)::INT AS is_after
    FROM departures AS split JOIN departures AS other USING (city_id, station_id)
)
SELECT city_id, station_id, shifted_on, count(*) FILTER (is_after = 0) AS days_before,
       count(*) FILTER (is_after = 1) AS days_after,
       exp(regr_slope(departure, is_after)) AS shift_factor,
       regr_r2(departure, is_after) AS explained
FROM splits
GROUP BY 1, 2, 3
HAVING days_before >= 5 AND days_after >= 5 AND round(stddev_pop(departure), 6) > 0
QUALIFY 1 = row_number() OVER (PARTITION BY city_id, station_id
                               ORDER BY round(explained, 6) DESC, shifted_on)
