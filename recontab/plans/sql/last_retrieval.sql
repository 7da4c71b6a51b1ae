SELECT i.company_id, i.ticker, (SELECT max(f.retrieved_at) FROM filings f WHERE f.company_id = i.company_id) AS last_pull
FROM issuers i
