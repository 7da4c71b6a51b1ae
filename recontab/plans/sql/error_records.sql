-- Rejected incoming fact rows with the first broken rule: reference rules, then the domain rules in order.
-- The message and JSON context are free text and are not stated here.
WITH flagged AS (
    SELECT b.*,
           NOT EXISTS (SELECT 1 FROM issuers i WHERE i.company_id = b.company_id) AS unknown_company,
           NOT EXISTS (SELECT 1 FROM filings f WHERE f.raw_id = b.raw_id) AS unknown_document
    FROM fact_batches b
), typed AS (
    SELECT ingest_seq, company_id,
           CASE WHEN unknown_company THEN 'unknown_company'
                WHEN unknown_document THEN 'unknown_document'
                WHEN company_id IS NULL THEN 'null_company_id'
                WHEN raw_id IS NULL THEN 'null_raw_id'
                WHEN fiscal_year IS NULL THEN 'null_fiscal_year'
                WHEN fiscal_period IS NULL THEN 'null_fiscal_period'
                WHEN metric_name IS NULL THEN 'null_metric_name'
                WHEN metric_value IS NULL THEN 'null_metric_value'
                WHEN isnan(metric_value) THEN 'nan_metric_value'
                WHEN unit IS NULL THEN 'null_unit'
                WHEN extraction_method IS NULL THEN 'null_extraction_method'
                WHEN extraction_method NOT IN ('manual', 'xbrl_api', 'pdf_table') THEN 'bad_extraction_method'
           END AS error_type
    FROM flagged
)
SELECT ingest_seq, 'validation' AS stage, error_type, company_id FROM typed WHERE error_type IS NOT NULL
