-- uses: stg_historical, stg_hourly
WITH early_live AS (
    SELECT city_id, observed_at::DATE AS observed_at, avg(COLUMNS(['us_aqi', 'european_aqi']))
    FROM stg_hourly
    WHERE ingested_at < TIMESTAMPTZ '2025-03-10 00:00:00+00'
    GROUP BY 1, 2
), early_days AS (
    SELECT city_id, observed_at,
           round(avg(COLUMNS(['us_aqi', 'european_aqi']))::DECIMAL(30, 6), 1)::DOUBLE
    FROM (FROM stg_historical WHERE us_aqi IS NOT NULL UNION ALL BY NAME FROM early_live)
    GROUP BY 1, 2
)
SELECT *, round((avg(us_aqi) OVER last_seven)::DECIMAL(30, 6), 1)::DOUBLE AS us_aqi_7d_avg
FROM early_days
WINDOW last_seven AS (PARTITION BY city_id ORDER BY observed_at ROWS 6 PRECEDING)
