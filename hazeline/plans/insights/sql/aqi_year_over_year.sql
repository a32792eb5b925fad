-- uses: measured_days
SELECT this.city_id, this.year, count(*) AS days, avg(this.us_aqi) AS mean_us_aqi,
       count(previous.us_aqi) AS matched_days,
       avg(this.us_aqi) FILTER (previous.us_aqi IS NOT NULL) AS matched_mean,
       avg(previous.us_aqi) AS previous_matched_mean,
       round(matched_mean, 6) < round(previous_matched_mean, 6) AS improved
FROM measured_days AS this
LEFT JOIN measured_days AS previous
    ON previous.city_id = this.city_id AND previous.year = this.year - 1
   AND previous.month = this.month AND day(previous.observed_at) = day(this.observed_at)
GROUP BY 1, 2
