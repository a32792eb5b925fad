-- uses: pollutant_values
SELECT city_id, pollutant, count(*) AS value_count, avg(value) AS mean_value, max(value)
           AS max_value,
       (rank() OVER (PARTITION BY city_id ORDER BY round(avg(value), 6) DESC))::INT
           AS pollutant_rank
FROM pollutant_values
GROUP BY 1, 2
