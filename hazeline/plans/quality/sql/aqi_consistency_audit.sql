-- uses: stg_hourly
WITH concentrations AS (
    SELECT *
    FROM (SELECT row_number() OVER () AS reading, * FROM stg_hourly WHERE us_aqi BETWEEN 0 AND 500)
    UNPIVOT (value FOR pollutant IN (
        pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone))
    WHERE value >= 0
), compared AS (
    SELECT reading, station_id, date_trunc('week', observed_at)::DATE AS week_start,
           min(us_aqi - index_low - (index_high - index_low) * (least(value, conc_high) - conc_low)
                                    / (conc_high - conc_low)) AS difference
    FROM concentrations
    ASOF LEFT JOIN index_bands
        ON concentrations.pollutant = index_bands.pollutant AND value >= conc_low
    GROUP BY 1, 2, 3 HAVING count(*) = 6
)
SELECT station_id, week_start, count(difference) AS readings, avg(difference) AS mean_difference,
       avg(abs(difference)) AS mean_abs_difference,
       count(*) FILTER (round(abs(difference), 6) > 50) AS far_off
FROM compared
GROUP BY 1, 2
