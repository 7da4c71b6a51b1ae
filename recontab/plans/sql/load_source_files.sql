WITH manual AS (
WITH t AS (
    SELECT line_id,
           regexp_replace(company_id, '^\s+|\s+$', '', 'g') AS c, regexp_replace(fiscal_year, '^\s+|\s+$', '', 'g') AS y,
           regexp_replace(fiscal_period, '^\s+|\s+$', '', 'g') AS p, regexp_replace(metric_name, '^\s+|\s+$', '', 'g') AS m,
           regexp_replace(metric_value, '^\s+|\s+$', '', 'g') AS v, regexp_replace(unit, '^\s+|\s+$', '', 'g') AS u,
           regexp_replace(currency, '^\s+|\s+$', '', 'g') AS cur
    FROM release_rows
)
SELECT line_id, TRY_CAST(c AS BIGINT) AS company_id, TRY_CAST(y AS INTEGER) AS fiscal_year, p AS fiscal_period, m AS metric_name,
       TRY_CAST(v AS DOUBLE) AS metric_value, u AS unit, CASE WHEN cur IS NULL OR cur = '' THEN 'USD' ELSE cur END AS currency,
       'manual' AS extraction_method
FROM t
WHERE regexp_full_match(c, '[0-9]+') AND regexp_full_match(y, '[0-9]{4}') AND regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
), api AS (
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
), candidates AS (
    SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, metric_value, unit, currency, line_id,
           NULL::BIGINT AS raw_id, NULL::TIMESTAMPTZ AS fetched, line_id AS seq
    FROM manual
    UNION ALL
    SELECT a.company_id, a.fiscal_year, a.fiscal_period, a.metric_name, a.extraction_method, a.metric_value, a.unit, a.currency, NULL,
           a.raw_id, f.retrieved_at, a.raw_id
    FROM api a JOIN filings f USING (raw_id)
), stored AS (
    SELECT * FROM candidates
    WHERE company_id IN (SELECT company_id FROM issuers) AND fiscal_period IS NOT NULL AND metric_name IS NOT NULL
      AND unit IS NOT NULL AND metric_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name, extraction_method ORDER BY fetched, seq) = 1
), pairs AS (
    SELECT company_id, fiscal_year, fiscal_period, metric_name,
           abs(m.metric_value - x.metric_value) / greatest(abs(m.metric_value), 1) * 100 AS pct
    FROM stored m JOIN stored x USING (company_id, fiscal_year, fiscal_period, metric_name)
    WHERE m.extraction_method = 'manual' AND x.extraction_method = 'xbrl_api'
)
SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, metric_value, unit, currency, line_id, raw_id,
       CASE WHEN pct IS NULL THEN 'unvalidated' WHEN pct = 0 THEN 'validated_match' WHEN pct <= 0.5 THEN 'flagged_suspicious'
            ELSE 'validated_mismatch' END AS validation_status
FROM stored LEFT JOIN pairs USING (company_id, fiscal_year, fiscal_period, metric_name)
