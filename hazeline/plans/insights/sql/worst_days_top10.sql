-- uses: measured_days
SELECT city_id, year,
       (row_number() OVER (PARTITION BY city_id, year ORDER BY us_aqi DESC, observed_at))::INT
           AS place,
       observed_at, us_aqi, aqi_category
FROM measured_days
QUALIFY place <= 10
