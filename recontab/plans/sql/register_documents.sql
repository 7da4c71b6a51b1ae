WITH d AS (
    SELECT raw_id, company_id, source_url, retrieved_at,
           sha256(replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10))) AS content_hash
    FROM filings WHERE body IS NOT NULL
)
SELECT raw_id, content_hash,
       first_value(raw_id) OVER (PARTITION BY company_id, source_url, content_hash ORDER BY retrieved_at, raw_id) AS doc_raw_id,
       first_value(raw_id) OVER (PARTITION BY company_id, source_url, content_hash ORDER BY retrieved_at, raw_id) <> raw_id AS was_duplicate
FROM d
