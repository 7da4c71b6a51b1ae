SELECT 'ticker' AS kind, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS key_value, count(*) AS n
FROM issuers GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'cik', cik, count(*) FROM issuers WHERE cik IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'document', company_id::VARCHAR || '|' || source_url || '|'
       || sha256(replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10))), count(*)
FROM filings WHERE body IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'fact', company_id::VARCHAR || '|' || fiscal_year::VARCHAR || '|' || fiscal_period || '|' || metric_name
       || '|' || extraction_method, count(*)
FROM fact_batches
WHERE company_id IS NOT NULL AND fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL
  AND metric_name IS NOT NULL AND extraction_method IS NOT NULL
GROUP BY 2 HAVING count(*) > 1
