WITH valid AS (
    SELECT b.* FROM fact_batches b
    WHERE b.company_id IN (SELECT company_id FROM issuers)
      AND b.raw_id IN (SELECT raw_id FROM filings)
      AND b.fiscal_year IS NOT NULL AND b.fiscal_period IS NOT NULL AND b.metric_name IS NOT NULL
      AND b.unit IS NOT NULL AND b.metric_value IS NOT NULL AND NOT isnan(b.metric_value)
      AND b.extraction_method IN ('manual', 'xbrl_api', 'pdf_table')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name,
                                 extraction_method ORDER BY ingest_seq) AS rn
    FROM valid
), loaded AS (
    SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, metric_value, unit,
           coalesce(currency, 'USD') AS currency, raw_id, ingest_seq, retrieved_at
    FROM ranked WHERE rn = 1
),
m AS (SELECT * FROM loaded WHERE extraction_method = 'manual'),
x AS (SELECT * FROM loaded WHERE extraction_method = 'xbrl_api'),
j AS (
    SELECT coalesce(m.company_id, x.company_id) AS company_id, coalesce(m.fiscal_year, x.fiscal_year) AS fiscal_year,
           coalesce(m.fiscal_period, x.fiscal_period) AS fiscal_period, coalesce(m.metric_name, x.metric_name) AS metric_name,
           m.metric_value AS value_a, x.metric_value AS value_b
    FROM m FULL OUTER JOIN x ON m.company_id = x.company_id AND m.fiscal_year = x.fiscal_year
     AND m.fiscal_period = x.fiscal_period AND m.metric_name = x.metric_name
)
SELECT *, abs(value_a - value_b) / (CASE WHEN abs(value_a) > 1 THEN abs(value_a) ELSE 1 END) * 100 AS pct_difference,
       CASE WHEN value_a IS NULL THEN 'missing_a' WHEN value_b IS NULL THEN 'missing_b'
            WHEN abs(value_a - value_b) / (CASE WHEN abs(value_a) > 1 THEN abs(value_a) ELSE 1 END) * 100 = 0 THEN 'match'
            WHEN abs(value_a - value_b) / (CASE WHEN abs(value_a) > 1 THEN abs(value_a) ELSE 1 END) * 100 <= 0.5 THEN 'minor_diff'
            ELSE 'mismatch' END AS status
FROM j
