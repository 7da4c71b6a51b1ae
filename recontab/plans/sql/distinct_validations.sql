SELECT validation_id, company_id, fiscal_year, fiscal_period, metric_name, value_source_a, value_source_b,
       value_a, value_b, pct_difference, status, checked_at
FROM (SELECT *, row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name, value_source_a,
                                   value_source_b ORDER BY checked_at DESC, validation_id DESC) AS rn
      FROM comparison_log)
WHERE rn = 1
