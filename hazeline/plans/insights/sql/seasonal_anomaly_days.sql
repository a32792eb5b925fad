-- uses: measured_days
WITH norms AS (
    SELECT city_id, month, avg(us_aqi) AS norm_mean, stddev_samp(us_aqi) AS norm_stddev
    FROM measured_days
    GROUP BY 1, 2
    HAVING count(*) >= 20 AND count(DISTINCT us_aqi) >= 2
)
SELECT city_id, observed_at, us_aqi, norm_mean, norm_stddev,
       (us_aqi - norm_mean) / norm_stddev AS z_score
FROM measured_days JOIN norms USING (city_id, month)
WHERE abs(round(z_score, 6)) > 3
