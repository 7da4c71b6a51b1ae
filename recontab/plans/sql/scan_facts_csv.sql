WITH t AS (
    SELECT line_id,
           regexp_replace(company_id, '^\s+|\s+$', '', 'g') AS c, regexp_replace(fiscal_year, '^\s+|\s+$', '', 'g') AS y,
           regexp_replace(fiscal_period, '^\s+|\s+$', '', 'g') AS p, regexp_replace(metric_name, '^\s+|\s+$', '', 'g') AS m,
           regexp_replace(metric_value, '^\s+|\s+$', '', 'g') AS v, regexp_replace(unit, '^\s+|\s+$', '', 'g') AS u,
           regexp_replace(currency, '^\s+|\s+$', '', 'g') AS cur
    FROM release_rows
)
SELECT line_id, CAST(c AS BIGINT) AS company_id, CAST(y AS INTEGER) AS fiscal_year, p AS fiscal_period, m AS metric_name,
       CAST(v AS DOUBLE) AS metric_value, u AS unit, CASE WHEN cur IS NULL OR cur = '' THEN 'USD' ELSE cur END AS currency,
       'manual' AS extraction_method
FROM t
WHERE regexp_full_match(c, '[0-9]+') AND regexp_full_match(y, '[0-9]{4}') AND regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
