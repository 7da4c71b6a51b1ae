WITH fetches AS (
    SELECT company_id, source_url, retrieved_at, raw_id, coalesce(http_status <> 200, true) OR body IS NULL AS failed,
           row_number() OVER (PARTITION BY company_id, source_url ORDER BY retrieved_at DESC, raw_id DESC) AS back
    FROM filings
), addresses AS (
    SELECT company_id, source_url, bool_or(back = 1 AND failed) AS last_failed, min(CASE WHEN NOT failed THEN back END) AS good,
           max(back) AS n, max(CASE WHEN NOT failed THEN retrieved_at END) AS last_good_fetch
    FROM fetches GROUP BY company_id, source_url
), pulls AS (
    SELECT i.company_id, max(f.retrieved_at) AS last_pull FROM issuers i LEFT JOIN filings f USING (company_id) GROUP BY i.company_id
)
SELECT a.company_id, a.source_url, CASE WHEN last_failed THEN 'failed' ELSE 'stale' END AS reason,
       coalesce(good - 1, n) AS n_failures, last_good_fetch
FROM addresses a LEFT JOIN pulls p USING (company_id)
WHERE last_failed OR epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_pull) >= 101 * 86400000000
UNION ALL
SELECT company_id, NULL, 'never', 0, NULL FROM pulls WHERE last_pull IS NULL
