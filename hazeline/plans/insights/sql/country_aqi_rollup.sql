-- uses: measured_days
WITH city_days AS (
    SELECT measured_days.*, coalesce(country, 'unknown') AS country
    FROM measured_days LEFT JOIN cities USING (city_id)
)
SELECT CASE grouping(country, year, month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'all' END AS grain,
       country, year, month, count(DISTINCT city_id) AS city_count, count(*) AS city_days,
       count(*) FILTER (us_aqi > 100) AS days_over_100,
       avg(us_aqi) AS mean_us_aqi, max(us_aqi) AS max_us_aqi
FROM city_days
GROUP BY ROLLUP (country, year, month)
HAVING count(*) > 0
