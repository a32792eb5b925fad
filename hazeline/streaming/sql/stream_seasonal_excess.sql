-- uses: stg_hourly, stg_historical
WITH norms AS (
    SELECT city_id, month(observed_at) AS month,
           list(pm2_5 ORDER BY pm2_5)[ceil(count(*) * 90 / 100)::BIGINT] AS norm_pm2_5
    FROM stg_historical WHERE pm2_5 >= 0 GROUP BY 1, 2
)
SELECT stg_hourly.city_id, observed_at::DATE AS observed_on, count(*) AS readings, norm_pm2_5,
       sum((pm2_5 > norm_pm2_5)::INT)::BIGINT AS readings_over
FROM stg_hourly
LEFT JOIN norms ON norms.city_id = stg_hourly.city_id AND norms.month = month(observed_at)
WHERE pm2_5 >= 0
GROUP BY 1, 2, norm_pm2_5
