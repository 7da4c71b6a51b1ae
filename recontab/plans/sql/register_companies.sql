WITH t AS (
    SELECT *, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS nt,
           row_number() OVER (PARTITION BY upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g'))
                              ORDER BY added_at NULLS LAST, company_id) AS rn
    FROM issuers
)
SELECT nt AS ticker, company_id, company_name, cik, sector, added_at FROM t WHERE rn = 1
