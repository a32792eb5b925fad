-- uses: pollutant_values
WITH day_values AS (
    SELECT city_id, observed_at, pollutant, avg(value) AS concentration
    FROM pollutant_values WHERE value >= 0 GROUP BY ALL
)
SELECT day_values.*,
       index_low + (index_high - index_low) * (least(concentration, conc_high) - conc_low)
                   / (conc_high - conc_low) AS sub_index
FROM day_values
ASOF JOIN index_bands ON day_values.pollutant = index_bands.pollutant AND concentration >= conc_low
QUALIFY 1 = row_number() OVER (PARTITION BY city_id, observed_at
                               ORDER BY round(sub_index, 6) DESC, day_values.pollutant)
