SELECT * EXCLUDE (body), timezone('UTC', run_started_at) AS run_start,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS answer
FROM api_payloads
