-- uses: mart_pollutants
SELECT * FROM mart_pollutants
WHERE least(pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone) < 0
