-- uses: measured_days
WITH means AS (
    SELECT city_id, make_date(year, month, 1) AS month_start, coalesce(country, 'unknown')
               AS country,
           count(*) AS days, avg(us_aqi) AS mean_us_aqi
    FROM measured_days LEFT JOIN cities USING (city_id)
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *,
           (rank() OVER (PARTITION BY month_start
                         ORDER BY round(mean_us_aqi, 6) DESC))::INT AS overall_rank,
           (rank() OVER (PARTITION BY month_start, country
                         ORDER BY round(mean_us_aqi, 6) DESC))::INT AS country_rank
    FROM means
)
SELECT this.*, previous.overall_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS previous
    ON previous.city_id = this.city_id
        AND previous.month_start = this.month_start - INTERVAL 1 MONTH
