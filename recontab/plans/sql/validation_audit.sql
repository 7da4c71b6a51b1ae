SELECT validation_id, company_id, fiscal_year, metric_name, regexp_replace(value_source_a, '_', ' ') AS source_a, value_a,
       regexp_replace(value_source_b, '_', ' ') AS source_b, value_b, pct_difference, status
FROM comparison_log WHERE status = 'mismatch'
