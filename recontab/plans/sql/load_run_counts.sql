WITH valid AS (
    SELECT b.* FROM fact_batches b
    WHERE b.company_id IN (SELECT company_id FROM issuers)
      AND b.raw_id IN (SELECT raw_id FROM filings)
      AND b.fiscal_year IS NOT NULL AND b.fiscal_period IS NOT NULL AND b.metric_name IS NOT NULL
      AND b.unit IS NOT NULL AND b.metric_value IS NOT NULL AND NOT isnan(b.metric_value)
      AND b.extraction_method IN ('manual', 'xbrl_api', 'pdf_table')
), first_rows AS (
    SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, min(ingest_seq) AS stored_seq, arg_min(metric_value, ingest_seq) AS stored_value
    FROM valid GROUP BY ALL
), judged AS (
    SELECT b.run_id, b.ingest_seq, v.metric_value, f.stored_seq, f.stored_value
    FROM fact_batches b LEFT JOIN valid v ON v.ingest_seq = b.ingest_seq
    LEFT JOIN first_rows f ON f.company_id = v.company_id AND f.fiscal_year = v.fiscal_year AND f.fiscal_period = v.fiscal_period
     AND f.metric_name = v.metric_name AND f.extraction_method = v.extraction_method
)
SELECT run_id, count(*) AS n_rows, count_if(ingest_seq = stored_seq) AS n_inserted, count_if(ingest_seq > stored_seq) AS n_duplicate,
       count_if(ingest_seq > stored_seq AND metric_value <> stored_value) AS n_conflicting,
       count_if(stored_seq IS NULL) AS n_rejected,
       CASE WHEN count_if(stored_seq IS NULL) > 0 THEN 'partial_failure' ELSE 'success' END AS status
FROM judged GROUP BY run_id
