WITH valid AS (
    SELECT b.* FROM fact_batches b
    WHERE b.company_id IN (SELECT company_id FROM issuers)
      AND b.raw_id IN (SELECT raw_id FROM filings)
      AND b.fiscal_year IS NOT NULL AND b.fiscal_period IS NOT NULL AND b.metric_name IS NOT NULL
      AND b.unit IS NOT NULL AND b.metric_value IS NOT NULL AND NOT isnan(b.metric_value)
      AND b.extraction_method IN ('manual', 'xbrl_api', 'pdf_table')
), versions AS (
    SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, raw_id, arg_min(metric_value, ingest_seq) AS metric_value, arg_min(retrieved_at, ingest_seq) AS retrieved_at,
           min(ingest_seq) AS ingest_seq
    FROM valid GROUP BY company_id, fiscal_year, fiscal_period, metric_name, extraction_method, raw_id
), loaded AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name, extraction_method ORDER BY ingest_seq) = 1
), newest AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name, extraction_method ORDER BY retrieved_at DESC, ingest_seq DESC) = 1
), chosen AS (
    SELECT l.company_id, l.fiscal_year, l.fiscal_period, l.metric_name, l.extraction_method, l.metric_value AS old_value,
           CASE WHEN l.fiscal_year = 2025 THEN n.metric_value ELSE l.metric_value END AS metric_value,
           CASE WHEN l.fiscal_year = 2025 THEN n.raw_id ELSE l.raw_id END AS raw_id,
           CASE WHEN l.fiscal_year = 2025 THEN n.retrieved_at ELSE l.retrieved_at END AS retrieved_at
    FROM loaded l JOIN newest n USING (company_id, fiscal_year, fiscal_period, metric_name, extraction_method)
)
SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, metric_value, raw_id, retrieved_at, old_value, metric_value <> old_value AS restated FROM chosen
