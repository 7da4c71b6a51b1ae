WITH api AS (
    SELECT raw_id, company_id, body::JSON AS j
    FROM filings WHERE source_type = 'sec_api_json' AND body IS NOT NULL AND json_valid(body)
), ok AS (
    SELECT raw_id, company_id, j, CAST(json_extract_string(j, '$.fiscal_year') AS DOUBLE) AS fy
    FROM api
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.fiscal_year') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND json_type(j, '$.facts') = 'OBJECT'
), entries AS (
    SELECT raw_id, company_id, fy, k, json_extract(j, '$.facts."' || k || '"') AS x
    FROM (SELECT raw_id, company_id, fy, j, unnest(json_keys(j, '$.facts')) AS k FROM ok WHERE fy = floor(fy))
)
SELECT e.raw_id, e.company_id, e.fy::INTEGER AS fiscal_year, 'FY' AS fiscal_period, e.k AS metric_name,
       CAST(json_extract_string(e.x, '$') AS DOUBLE) AS metric_value, coalesce(r.unit, 'USD_thousands') AS unit,
       'USD' AS currency, 'xbrl_api' AS extraction_method
FROM entries e LEFT JOIN metric_rules r ON e.k = r.metric_name
WHERE json_type(e.x) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
