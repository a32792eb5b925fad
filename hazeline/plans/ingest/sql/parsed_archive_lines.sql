SELECT line_id, city_id,
       CASE WHEN regexp_full_match(date, '\d\d-\d\d-\d\d')
            THEN try_strptime(date[:6] || '20' || date[7:], '%d-%m-%Y')::DATE::VARCHAR END AS date,
       try_cast(regexp_extract(COLUMNS(* EXCLUDE (line_id, city_id, date)),
                               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
           .nullif('inf').nullif('-inf')
FROM archive_rows
