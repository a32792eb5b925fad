WITH files AS (
    SELECT file_id, city_id,
           list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: trim(line, ' ') <> '') AS lines
    FROM archive_files
), split_lines AS (
    SELECT file_id, city_id, generate_subscripts(lines, 1) AS line_number,
           regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS texts
    FROM files
), fields AS (
    SELECT * EXCLUDE (text),
           if(regexp_full_match(text, '"([^"]|"")*"'), replace(text[2:-2], '""', '"'), text)
               AS field
    FROM (SELECT * EXCLUDE (texts), generate_subscripts(texts, 1) AS place, unnest(texts) AS text
          FROM split_lines)
), headers AS (
    SELECT file_id, place, lower(field) AS name,
           place = min(place) OVER (PARTITION BY file_id, lower(field)) AS counts
    FROM fields WHERE line_number = 1
), named AS (
    SELECT *, CASE WHEN counts THEN nullif(field, '') END AS value
    FROM fields JOIN headers USING (file_id, place) WHERE line_number > 1
)
SELECT file_id, city_id,
       max(value) FILTER (name = 'date') AS date,
       max(value) FILTER (name = 'pm10') AS pm10,
       max(value) FILTER (name = 'pm2_5') AS pm2_5,
       max(value) FILTER (name = 'carbon_monoxide') AS carbon_monoxide,
       max(value) FILTER (name = 'nitrogen_dioxide') AS nitrogen_dioxide,
       max(value) FILTER (name = 'sulphur_dioxide') AS sulphur_dioxide,
       max(value) FILTER (name = 'ozone') AS ozone,
       max(value) FILTER (name = 'aerosol_optical_depth') AS aerosol_optical_depth,
       max(value) FILTER (name = 'dust') AS dust,
       max(value) FILTER (name = 'uv_index') AS uv_index,
       max(value) FILTER (name = 'us_aqi') AS us_aqi,
       max(value) FILTER (name = 'european_aqi') AS european_aqi,
       string_agg(name || '=' || value, ';' ORDER BY place) FILTER (name NOT IN (
           'date', 'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide',
           'ozone',
           'aerosol_optical_depth', 'dust', 'uv_index', 'us_aqi', 'european_aqi')) AS extra
FROM named
GROUP BY file_id, city_id, line_number
