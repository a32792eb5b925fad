-- uses: stg_hourly
WITH lags AS (
    SELECT city_id,
           floor((epoch_us(ingested_at) - epoch_us(observed_at)) / 6e7)::BIGINT
               + utc_offset_minutes AS lag
    FROM stg_hourly JOIN cities USING (city_id)
    WHERE utc_offset_minutes IS NOT NULL
)
SELECT city_id, count(*) AS readings,
       count(*) FILTER (lag > 120) AS over_2h, count(*) FILTER (lag > 360) AS over_6h,
       list(lag ORDER BY lag)[ceil(count(*) * 50 / 100)::BIGINT] AS p50_minutes,
       list(lag ORDER BY lag)[ceil(count(*) * 99 / 100)::BIGINT] AS p99_minutes,
       max(lag) AS max_minutes
FROM lags
GROUP BY 1
