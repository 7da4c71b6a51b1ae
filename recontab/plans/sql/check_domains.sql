SELECT ingest_seq,
       list_filter([
         CASE WHEN company_id IS NULL THEN 'null_company_id' END,
         CASE WHEN raw_id IS NULL THEN 'null_raw_id' END,
         CASE WHEN fiscal_year IS NULL THEN 'null_fiscal_year' END,
         CASE WHEN fiscal_period IS NULL THEN 'null_fiscal_period' END,
         CASE WHEN metric_name IS NULL THEN 'null_metric_name' END,
         CASE WHEN metric_value IS NULL THEN 'null_metric_value' END,
         CASE WHEN isnan(metric_value) THEN 'nan_metric_value' END,
         CASE WHEN unit IS NULL THEN 'null_unit' END,
         CASE WHEN extraction_method IS NULL THEN 'null_extraction_method' END,
         CASE WHEN extraction_method NOT IN ('manual', 'xbrl_api', 'pdf_table') THEN 'bad_extraction_method' END,
         CASE WHEN currency <> 'USD' THEN 'bad_currency' END], lambda x: x IS NOT NULL) AS violations,
       len(list_filter([
         CASE WHEN company_id IS NULL THEN 1 END, CASE WHEN raw_id IS NULL THEN 1 END,
         CASE WHEN fiscal_year IS NULL THEN 1 END, CASE WHEN fiscal_period IS NULL THEN 1 END,
         CASE WHEN metric_name IS NULL THEN 1 END, CASE WHEN metric_value IS NULL THEN 1 END,
         CASE WHEN isnan(metric_value) THEN 1 END, CASE WHEN unit IS NULL THEN 1 END,
         CASE WHEN extraction_method IS NULL THEN 1 END,
         CASE WHEN extraction_method NOT IN ('manual', 'xbrl_api', 'pdf_table') THEN 1 END,
         CASE WHEN currency <> 'USD' THEN 1 END], lambda x: x IS NOT NULL)) = 0 AS is_valid
FROM fact_batches
