-- uses: mart_daily_aqi
SELECT city_id, lag(observed_at) OVER series + 1 AS gap_start, observed_at - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS missing_days,
       lag(us_aqi) OVER series AS us_aqi_before, us_aqi AS us_aqi_after
FROM mart_daily_aqi
WHERE us_aqi IS NOT NULL
WINDOW series AS (PARTITION BY city_id ORDER BY observed_at)
QUALIFY missing_days > 0
