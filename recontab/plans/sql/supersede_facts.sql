WITH valid AS (
    SELECT b.* FROM fact_batches b
    WHERE b.company_id IN (SELECT company_id FROM issuers)
      AND b.raw_id IN (SELECT raw_id FROM filings)
      AND b.fiscal_year IS NOT NULL AND b.fiscal_period IS NOT NULL AND b.metric_name IS NOT NULL
      AND b.unit IS NOT NULL AND b.metric_value IS NOT NULL AND NOT isnan(b.metric_value)
      AND b.extraction_method IN ('manual', 'xbrl_api', 'pdf_table')
), versions AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name,
                          extraction_method, raw_id ORDER BY ingest_seq) AS rn FROM valid) WHERE rn = 1
)
SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, raw_id, metric_value, retrieved_at,
       row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name, extraction_method
                          ORDER BY retrieved_at DESC, ingest_seq DESC) = 1 AS is_current
FROM versions
