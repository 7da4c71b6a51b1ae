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
p AS (SELECT * FROM loaded WHERE extraction_method = 'pdf_table')
SELECT coalesce(m.company_id, p.company_id) AS company_id, coalesce(m.fiscal_year, p.fiscal_year) AS fiscal_year,
       coalesce(m.fiscal_period, p.fiscal_period) AS fiscal_period, coalesce(m.metric_name, p.metric_name) AS metric_name,
       m.metric_value AS value_a, p.metric_value AS value_b
FROM m FULL OUTER JOIN p ON m.company_id = p.company_id AND m.fiscal_year = p.fiscal_year
 AND m.fiscal_period = p.fiscal_period AND m.metric_name = p.metric_name
