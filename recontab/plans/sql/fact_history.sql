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
), moments AS (
    SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, retrieved_at AS known_from, arg_max(metric_value, ingest_seq) AS metric_value, arg_max(raw_id, ingest_seq) AS raw_id
    FROM versions GROUP BY company_id, fiscal_year, fiscal_period, metric_name, extraction_method, retrieved_at
), changes AS (
    SELECT * FROM moments
    QUALIFY lag(metric_value) OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name, extraction_method ORDER BY known_from) IS DISTINCT FROM metric_value
)
SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, known_from, lead(known_from) OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name, extraction_method ORDER BY known_from) AS known_to, metric_value, raw_id
FROM changes
