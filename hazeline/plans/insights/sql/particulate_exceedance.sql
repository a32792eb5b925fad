-- uses: pollutant_values
WITH day_values AS (
    SELECT city_id, observed_at, pollutant, avg(value) AS value FROM pollutant_values GROUP BY ALL
)
SELECT city_id, year(observed_at)::INT AS year, pollutant, threshold::DOUBLE AS threshold,
       count(*) AS days, count(*) FILTER (round(value, 6) > threshold) AS days_over,
       days_over / count(*) AS share_over, avg(value) AS annual_mean
FROM day_values
JOIN (VALUES ('pm2_5', 15), ('pm10', 45)) AS limits(pollutant, threshold) USING (pollutant)
GROUP BY 1, 2, 3, 4
