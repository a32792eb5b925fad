-- uses: mart_daily_aqi
WITH RECURSIVE polluted AS (
    SELECT city_id, observed_at, us_aqi, radians(latitude) AS north, radians(longitude) AS east
    FROM mart_daily_aqi JOIN cities USING (city_id)
    WHERE us_aqi > 100 AND isfinite(latitude + longitude)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), links AS (
    SELECT observed_at, a.city_id, b.city_id AS neighbour
    FROM polluted AS a JOIN polluted AS b USING (observed_at)
    WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin((a.north - b.north) / 2), 2)
              + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)))) <= 50
), reached(observed_at, city_id, origin, origin_aqi) AS (
    SELECT observed_at, city_id, city_id, us_aqi FROM polluted
    UNION
    SELECT observed_at, neighbour, origin, origin_aqi
    FROM reached JOIN links USING (observed_at, city_id)
)
SELECT city_id, observed_at, min(origin) AS cluster_id, count(*) AS cluster_size,
       max(origin_aqi) AS cluster_peak
FROM reached
GROUP BY 1, 2
