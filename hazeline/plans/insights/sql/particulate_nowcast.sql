-- uses: stg_hourly, aqi_scale
WITH hours AS (
    SELECT station_id, date_trunc('hour', observed_at) AS taken_at, avg(pm2_5) AS value
    FROM stg_hourly WHERE pm2_5 >= 0 GROUP BY 1, 2
), terms AS (
    SELECT station_id, taken_at + to_hours(age) AS hour_start, age, value,
           greatest(min(value) OVER same / nullif(max(value) OVER same, 0), 0.5) ** age AS weight
    FROM (SELECT *, unnest(range(12)) AS age FROM hours)
    WINDOW same AS (PARTITION BY station_id, taken_at + to_hours(age))
), means AS (
    SELECT station_id, hour_start, max(value) FILTER (age = 0) AS pm2_5,
           round((sum(value * weight) / sum(weight))::DECIMAL(30, 6), 1)::DOUBLE AS nowcast
    FROM terms GROUP BY 1, 2 HAVING min(age) = 0 AND count(*) FILTER (age < 3) >= 2
), indexed AS (
    SELECT means.*,
           index_low + (index_high - index_low) * (least(nowcast, conc_high) - conc_low)
                       / (conc_high - conc_low) AS sub_index
    FROM means
    ASOF LEFT JOIN (FROM index_bands WHERE pollutant = 'pm2_5') ON nowcast >= conc_low
)
SELECT indexed.*, coalesce(label, 'Unknown') AS aqi_category
FROM indexed LEFT JOIN aqi_scale ON round(sub_index, 6) > above AND round(sub_index, 6) <= up_to
