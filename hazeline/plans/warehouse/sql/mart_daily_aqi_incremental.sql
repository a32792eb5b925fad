-- uses: mart_daily_aqi, early_daily_aqi
SELECT mart.*,
       CASE WHEN first_build.city_id IS NULL THEN 'inserted'
            WHEN mart.us_aqi IS DISTINCT FROM first_build.us_aqi
              OR mart.european_aqi IS DISTINCT FROM first_build.european_aqi
              OR mart.us_aqi_7d_avg IS DISTINCT FROM first_build.us_aqi_7d_avg THEN 'updated'
            ELSE 'unchanged' END AS action
FROM mart_daily_aqi AS mart LEFT JOIN early_daily_aqi AS first_build USING (city_id, observed_at)
