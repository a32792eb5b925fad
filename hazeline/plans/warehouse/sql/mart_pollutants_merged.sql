-- uses: mart_pollutants
SELECT city_id, observed_at, round(avg(COLUMNS([
           'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone'
       ]))::DECIMAL(30, 6), 2)::DOUBLE,
       count(*) AS source_rows
FROM mart_pollutants
GROUP BY 1, 2
