WITH l AS (
    SELECT i.company_id, i.ticker, max(f.retrieved_at) AS last_pull
    FROM issuers i LEFT JOIN filings f ON f.company_id = i.company_id GROUP BY ALL
), d AS (
    SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_pull)) / 86400000000.0) AS BIGINT) AS days_since
    FROM l
)
SELECT company_id, ticker, last_pull, days_since,
       CASE WHEN last_pull IS NULL THEN 'never' WHEN days_since > 100 THEN 'stale' ELSE 'fresh' END AS outcome
FROM d
