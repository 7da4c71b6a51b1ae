SELECT b.ingest_seq, i.company_id IS NULL AS missing_company, f.raw_id IS NULL AS missing_document
FROM fact_batches b
LEFT JOIN (SELECT DISTINCT company_id FROM issuers) i ON b.company_id = i.company_id
LEFT JOIN (SELECT DISTINCT raw_id FROM filings) f ON b.raw_id = f.raw_id
WHERE i.company_id IS NULL OR f.raw_id IS NULL
