-- uses: hourly_silver_dedup
WITH station_days AS (
    SELECT city_id, station_id, date AS observed_on, pollutant,
           count(DISTINCT hour) FILTER (value >= 0) >= 18 AS complete,
           avg(value) FILTER (value >= 0) AS mean
    FROM hourly_silver_dedup
    UNPIVOT INCLUDE NULLS (value FOR pollutant IN (
        pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone))
    GROUP BY ALL
)
SELECT city_id, observed_on, pollutant, count(*) FILTER (complete) AS stations,
       count(*) FILTER (NOT complete) AS short_stations, avg(mean) FILTER (complete) AS mean_value,
       max(mean) FILTER (complete) AS worst_station_value
FROM station_days
GROUP BY ALL
