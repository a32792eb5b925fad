-- uses: measured_days
SELECT city_id, month, count(*) AS days, avg(us_aqi) AS mean_us_aqi,
       count(*) FILTER (us_aqi > 100) AS days_over_100,
       (rank() OVER (PARTITION BY city_id ORDER BY round(avg(us_aqi), 6) DESC))::INT AS month_rank
FROM measured_days
GROUP BY 1, 2
