-- uses: mart_daily_aqi, mart_pollutants
SELECT model, city_id, observed_at, count(*) AS row_count
FROM (SELECT 'mart_daily_aqi' AS model, city_id, observed_at FROM mart_daily_aqi
      UNION ALL
      SELECT 'mart_pollutants', city_id, observed_at FROM mart_pollutants)
WHERE city_id IS NOT NULL AND observed_at IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
