-- uses: mart_daily_aqi
SELECT *, year(observed_at)::INT AS year, month(observed_at)::INT AS month
FROM mart_daily_aqi
WHERE us_aqi IS NOT NULL
