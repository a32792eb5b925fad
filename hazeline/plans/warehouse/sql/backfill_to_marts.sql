-- uses: historical_silver_load, live_daily_aqi, aqi_scale
WITH delivered AS (
    SELECT city_id, date::DATE AS observed_at, us_aqi, european_aqi
    FROM historical_silver_load
    WHERE date IS NOT NULL AND us_aqi IS NOT NULL
), days AS (
    SELECT city_id, observed_at, round(avg(COLUMNS([
               'us_aqi', 'european_aqi'
           ]))::DECIMAL(30, 6), 1)::DOUBLE
    FROM (FROM delivered UNION ALL FROM live_daily_aqi)
    GROUP BY 1, 2
)
SELECT days.*,
       round((avg(us_aqi) OVER last_seven)::DECIMAL(30, 6), 1)::DOUBLE AS us_aqi_7d_avg,
       coalesce(label, 'Unknown') AS aqi_category
FROM days LEFT JOIN aqi_scale ON us_aqi > above AND us_aqi <= up_to
WINDOW last_seven AS (PARTITION BY city_id ORDER BY observed_at ROWS 6 PRECEDING)
