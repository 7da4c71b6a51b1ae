WITH flagged AS (
    SELECT b.run_id,
           CASE WHEN b.company_id NOT IN (SELECT company_id FROM issuers) OR b.company_id IS NULL THEN 'unknown_company'
                WHEN b.raw_id NOT IN (SELECT raw_id FROM filings) OR b.raw_id IS NULL THEN 'unknown_document'
                WHEN b.fiscal_year IS NULL THEN 'null_fiscal_year'
                WHEN b.fiscal_period IS NULL THEN 'null_fiscal_period'
                WHEN b.metric_name IS NULL THEN 'null_metric_name'
                WHEN b.metric_value IS NULL THEN 'null_metric_value'
                WHEN isnan(b.metric_value) THEN 'nan_metric_value'
                WHEN b.unit IS NULL THEN 'null_unit'
                WHEN b.extraction_method IS NULL THEN 'null_extraction_method'
                WHEN b.extraction_method NOT IN ('manual', 'xbrl_api', 'pdf_table') THEN 'bad_extraction_method'
           END AS error_type
    FROM fact_batches b
)
SELECT run_id, error_type, count(*) AS n FROM flagged WHERE error_type IS NOT NULL GROUP BY ALL
