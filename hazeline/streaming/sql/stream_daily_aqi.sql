-- uses: stg_hourly, aqi_scale
WITH days AS (
    SELECT city_id, observed_at::DATE AS observed_at, count(*) AS readings,
           round(avg(COLUMNS(['us_aqi', 'european_aqi']))::DECIMAL(30, 6), 1)::DOUBLE
    FROM stg_hourly
    GROUP BY 1, 2
)
SELECT days.*, coalesce(label, 'Unknown') AS aqi_category
FROM days LEFT JOIN aqi_scale ON us_aqi > above AND us_aqi <= up_to
