-- uses: stg_hourly
WITH readings AS (
    SELECT *, observed_at::DATE AS observed_on FROM stg_hourly
), calendar AS (
    SELECT station_id,
           unnest(generate_series(min(observed_on), max(observed_on), INTERVAL 1 DAY))::DATE
               AS observed_on
    FROM readings GROUP BY 1
)
SELECT station_id, observed_on, count(observed_at) AS readings,
       count(DISTINCT hour(observed_at))::INT AS hours_present,
       (count(DISTINCT hour(observed_at)) FILTER (us_aqi IS NOT NULL))::INT AS hours_with_aqi,
       hours_with_aqi / 24 AS completeness
FROM calendar LEFT JOIN readings USING (station_id, observed_on)
GROUP BY 1, 2
