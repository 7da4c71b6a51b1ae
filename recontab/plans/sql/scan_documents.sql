SELECT raw_id, company_id, source_type, fiscal_year,
       replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS text
FROM filings
