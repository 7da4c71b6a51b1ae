SELECT raw_id, source_type,
       CASE WHEN length(source_url) <= 70 THEN source_url ELSE substr(source_url, 1, 70) || '…' END AS url_short,
       fiscal_year, CAST(timezone('UTC', retrieved_at) AS DATE) AS retrieved_date
FROM filings
