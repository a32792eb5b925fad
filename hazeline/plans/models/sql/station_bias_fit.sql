-- uses: stg_hourly
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *
    FROM (SELECT city_id, station_id, date_trunc('hour', observed_at) AS hour_start,
                 ln(avg(pm2_5)) AS y
          FROM stg_hourly WHERE pm2_5 > 0 GROUP BY 1, 2, 3)
    QUALIFY count(*) OVER (PARTITION BY city_id, hour_start) >= 2
), fits(pass, city_id, station_id, hours, bias) AS (
    SELECT 0, city_id, station_id, count(*), 0::DOUBLE FROM cells GROUP BY 2, 3
    UNION ALL
    SELECT pass + 1, city_id, station_id, hours, avg(y - level)
    FROM (SELECT *, avg(y - bias) OVER (PARTITION BY city_id, hour_start) AS level
          FROM cells JOIN fits USING (city_id, station_id) WHERE pass < 10)
    GROUP BY 1, 2, 3, 4
)
SELECT city_id, station_id, hours, exp(bias) AS bias_factor FROM fits WHERE pass = 10
