-- uses: stg_hourly
WITH station_hours AS (
    SELECT city_id, station_id, date_trunc('hour', observed_at) AS hour_start, pollutant,
           avg(value) AS value
    FROM stg_hourly UNPIVOT (value FOR pollutant IN (pm2_5, nitrogen_dioxide))
    WHERE value >= 0 GROUP BY 1, 2, 3, 4
), setting_hours AS (
    SELECT station_hours.city_id, hour_start, pollutant, lower(trim(setting, ' ')) AS setting,
           avg(value) AS value
    FROM station_hours JOIN stations USING (station_id) GROUP BY 1, 2, 3, 4
)
SELECT city_id, exposed.setting, pollutant, count(*) AS shared_hours,
       avg(background.value) AS background_mean, avg(exposed.value - background.value) AS increment
FROM setting_hours AS exposed
JOIN setting_hours AS background USING (city_id, hour_start, pollutant)
WHERE exposed.setting IN ('roadside', 'industrial', 'residential')
  AND background.setting = 'background'
GROUP BY 1, 2, 3
