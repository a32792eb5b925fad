-- uses: measured_days
WITH means AS (
    SELECT city_id, month, year, round(avg(us_aqi)::DECIMAL(30, 6), 1)::DOUBLE AS mean
    FROM measured_days GROUP BY 1, 2, 3 HAVING count(*) >= 10
), slopes AS (
    SELECT city_id, (later.mean - earlier.mean) / (later.year - earlier.year) AS slope
    FROM means AS earlier JOIN means AS later USING (city_id, month)
    WHERE earlier.year < later.year
)
SELECT city_id, count(*) AS pairs, count(*) FILTER (slope > 0) AS rising,
       count(*) FILTER (slope < 0) AS falling, round(median(slope), 6) AS slope_per_year
FROM slopes
GROUP BY 1
