-- uses: stg_hourly, aqi_scale
WITH archive AS (
    SELECT city_id, try_strptime(date, '%Y-%m-%d')::DATE AS observed_at, us_aqi,
           CASE WHEN isfinite(european_aqi) THEN european_aqi END AS european_aqi,
           make_timestamp(epoch_us(ingested_at))::DATE AS loaded_on
    FROM raw_historical
    WHERE strftime(observed_at, '%Y-%m-%d') = date AND year(observed_at) > 0 AND isfinite(us_aqi)
), live AS (
    SELECT city_id, observed_at::DATE AS observed_at, us_aqi, european_aqi,
           make_timestamp(epoch_us(ingested_at))::DATE AS loaded_on
    FROM stg_hourly
), load_dates AS (
    SELECT DISTINCT city_id, loaded_on AS valid_from FROM (FROM archive UNION ALL FROM live)
), contributions AS (
    SELECT city_id, observed_at, valid_from, us_aqi, european_aqi
    FROM archive JOIN load_dates USING (city_id) WHERE loaded_on <= valid_from
    UNION ALL
    SELECT city_id, observed_at, valid_from, avg(us_aqi), avg(european_aqi)
    FROM live JOIN load_dates USING (city_id) WHERE loaded_on <= valid_from
    GROUP BY 1, 2, 3
), days AS (
    SELECT city_id, observed_at, valid_from,
           round(avg(COLUMNS(['us_aqi', 'european_aqi']))::DECIMAL(30, 6), 1)::DOUBLE
    FROM contributions
    GROUP BY 1, 2, 3
), marts AS (
    SELECT days.*,
           round((avg(us_aqi) OVER last_seven)::DECIMAL(30, 6), 1)::DOUBLE AS us_aqi_7d_avg,
           coalesce(label, 'Unknown') AS aqi_category
    FROM days LEFT JOIN aqi_scale ON us_aqi > above AND us_aqi <= up_to
    WINDOW last_seven AS (PARTITION BY city_id, valid_from ORDER BY observed_at ROWS 6 PRECEDING)
), news AS (
    FROM marts
    QUALIFY [us_aqi, european_aqi, us_aqi_7d_avg] IS DISTINCT FROM
        lag([us_aqi, european_aqi, us_aqi_7d_avg])
            OVER (PARTITION BY city_id, observed_at ORDER BY valid_from)
)
SELECT city_id, observed_at, (row_number() OVER through_time)::INT AS version, valid_from,
       lead(valid_from) OVER through_time AS valid_to,
       us_aqi, european_aqi, us_aqi_7d_avg, aqi_category
FROM news
WINDOW through_time AS (PARTITION BY city_id, observed_at ORDER BY valid_from)
