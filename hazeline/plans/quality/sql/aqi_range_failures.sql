-- uses: mart_daily_aqi
SELECT * FROM mart_daily_aqi WHERE us_aqi < 0 OR us_aqi > 500
