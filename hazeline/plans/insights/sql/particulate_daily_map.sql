-- uses: hourly_silver_dedup
WITH days AS (
    SELECT station_id, date AS observed_on, avg(pm2_5) AS value
    FROM hourly_silver_dedup WHERE pm2_5 >= 0 GROUP BY 1, 2
), near_rows AS (
    SELECT *, (grid_row + 0.5::DOUBLE) / 10 - 90 AS north
    FROM stations, range(1800) AS grid(grid_row)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND abs(north - latitude) < 0.23
), cells AS (
    SELECT station_id, grid_row, grid_col,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(north - latitude) / 2) ** 2
               + cos(radians(north)) * cos(radians(latitude))
                   * sin(radians((grid_col + 0.5::DOUBLE) / 10 - 180 - longitude) / 2) ** 2))) AS km
    FROM near_rows, range(3600) AS grid(grid_col)
)
SELECT observed_on, grid_row::INT AS grid_row, grid_col::INT AS grid_col, count(*) AS station_count,
       sum(value / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS pm2_5
FROM days JOIN cells USING (station_id)
WHERE km <= 25
GROUP BY 1, 2, 3
