WITH times AS (
    SELECT 'raw_hourly' AS source, city_id, timestamp AS raw_text, ingested_at,
           strftime(try_strptime(timestamp, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') AS rewritten
    FROM raw_hourly
    UNION ALL
    SELECT 'raw_historical', city_id, date, ingested_at,
           strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d')
    FROM raw_historical
)
SELECT source, city_id, raw_text, if(raw_text IS NULL, 'missing', 'malformed') AS reason,
       count(*) AS row_count, max(ingested_at) AS last_ingested_at
FROM times
WHERE NOT coalesce(rewritten = raw_text AND raw_text BETWEEN '0001' AND '9999-13', false)
GROUP BY 1, 2, 3
