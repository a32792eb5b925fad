-- uses: mart_daily_aqi
SELECT this.city_id, this.observed_at, this.us_aqi, this.us_aqi_7d_avg,
       round(avg(recent.us_aqi)::DECIMAL(30, 6), 1)::DOUBLE AS us_aqi_calendar_avg,
       count(recent.us_aqi)::INT AS days_in_window
FROM mart_daily_aqi AS this
JOIN mart_daily_aqi AS recent
    ON recent.city_id = this.city_id
   AND recent.observed_at BETWEEN this.observed_at - 6 AND this.observed_at
GROUP BY 1, 2, 3, 4
