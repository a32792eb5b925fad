-- uses: early_daily_aqi, historical_silver_upsert, live_daily_aqi, aqi_scale
WITH merged AS (
    SELECT city_id, try_strptime(date, '%Y-%m-%d')::DATE AS observed_at, us_aqi, european_aqi
    FROM historical_silver_upsert
    WHERE strftime(observed_at, '%Y-%m-%d') = date AND year(observed_at) > 0 AND us_aqi IS NOT NULL
), days AS (
    SELECT city_id, observed_at,
           round(avg(COLUMNS(['us_aqi', 'european_aqi']))::DECIMAL(30, 6), 1)::DOUBLE
    FROM (FROM merged UNION ALL FROM live_daily_aqi)
    GROUP BY 1, 2
), mart AS (
    SELECT days.*,
           round((avg(us_aqi) OVER last_seven)::DECIMAL(30, 6), 1)::DOUBLE AS us_aqi_7d_avg,
           coalesce(label, 'Unknown') AS aqi_category
    FROM days LEFT JOIN aqi_scale ON us_aqi > above AND us_aqi <= up_to
    WINDOW last_seven AS (PARTITION BY city_id ORDER BY observed_at ROWS 6 PRECEDING)
)
SELECT city_id, observed_at, mart.* EXCLUDE (city_id, observed_at),
       CASE WHEN first_build.city_id IS NULL THEN 'inserted'
            WHEN mart.city_id IS NULL THEN 'deleted'
            WHEN mart.us_aqi IS DISTINCT FROM first_build.us_aqi
              OR mart.european_aqi IS DISTINCT FROM first_build.european_aqi
              OR mart.us_aqi_7d_avg IS DISTINCT FROM first_build.us_aqi_7d_avg THEN 'updated'
            ELSE 'unchanged' END AS action,
       first_build.us_aqi AS previous_us_aqi
FROM mart FULL JOIN early_daily_aqi AS first_build USING (city_id, observed_at)
