-- uses: stg_hourly
WITH versions AS (
    SELECT *, 1 = row_number() OVER (PARTITION BY city_id, station_id, observed_at
                                     ORDER BY ingested_at DESC, us_aqi DESC NULLS LAST) AS latest
    FROM stg_hourly
)
SELECT city_id, observed_at::DATE AS observed_on, count(*) AS row_count,
       count(*) FILTER (latest) AS distinct_readings,
       avg(us_aqi) AS mean_as_loaded, avg(us_aqi) FILTER (latest) AS mean_latest
FROM versions
GROUP BY 1, 2
HAVING NOT bool_and(latest)
