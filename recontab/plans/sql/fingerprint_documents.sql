SELECT raw_id, CASE WHEN body IS NOT NULL
       THEN sha256(replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10))) END AS content_hash
FROM filings
