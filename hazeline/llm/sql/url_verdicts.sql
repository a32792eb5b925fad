WITH rules(verdict, own_host, own_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/'),
           ('block', 'ads-*', ''), ('block', 'adult-*', ''), ('block', 'casino-*', ''),
           ('block', 'spam-*', ''), ('block', '*-bets.*', ''), ('block', '*-pills.*', ''),
           ('block', '*', '/wp-admin/')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), winners AS (
    SELECT page_id, verdict, own_host || own_path AS name, contains(name, '*') AS is_pattern
    FROM addresses, rules
    WHERE ('.' || host) GLOB ('*.' || own_host) AND starts_with(path, own_path)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY page_id ORDER BY is_pattern, length(name) DESC, verdict DESC, name DESC)
)
SELECT page_id, host, path, CASE WHEN NOT is_pattern THEN name END AS rule,
       coalesce(verdict, 'allow') AS verdict, CASE WHEN is_pattern THEN name END AS pattern
FROM addresses LEFT JOIN winners USING (page_id)
