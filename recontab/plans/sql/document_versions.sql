WITH d AS (
    SELECT company_id, source_url, retrieved_at,
           sha256(replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10))) AS h
    FROM filings WHERE body IS NOT NULL
)
SELECT company_id, source_url, count(*) AS n_fetches, count(DISTINCT h) AS n_versions,
       count(*) - count(DISTINCT h) AS n_duplicates, min(retrieved_at) AS first_fetch, max(retrieved_at) AS last_fetch
FROM d GROUP BY ALL
