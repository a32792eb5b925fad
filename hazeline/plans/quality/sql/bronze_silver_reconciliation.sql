-- uses: uploaded_records
WITH delivered AS (
    SELECT run_date, run_hour, station_id, timestamp,
           [*COLUMNS([
               'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone',
               'us_aqi', 'european_aqi'
           ])] AS measures
    FROM uploaded_records
    WHERE strftime(try_strptime(timestamp, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = timestamp
), latest AS (
    SELECT station_id, timestamp, [*COLUMNS([
               'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide', 'ozone',
               'us_aqi', 'european_aqi'
           ])] AS measures
    FROM raw_hourly
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_id, timestamp
        ORDER BY ingested_at DESC, pm10 DESC NULLS LAST, pm2_5 DESC NULLS LAST,
                 carbon_monoxide DESC NULLS LAST, nitrogen_dioxide DESC NULLS LAST,
                 sulphur_dioxide DESC NULLS LAST, ozone DESC NULLS LAST,
                 us_aqi DESC NULLS LAST, european_aqi DESC NULLS LAST)
)
SELECT run_date, run_hour, count(*) AS records, count(*) - count(latest.measures) AS missing,
       count(*) FILTER (latest.measures IS NOT DISTINCT FROM delivered.measures) AS alike,
       records - missing - alike AS differing
FROM delivered LEFT JOIN latest USING (station_id, timestamp)
GROUP BY 1, 2
