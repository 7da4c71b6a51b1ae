WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name,
                         value_source_a, value_source_b ORDER BY checked_at DESC, validation_id DESC) AS rn
                   FROM comparison_log) WHERE rn = 1 AND pct_difference IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY metric_name ORDER BY pct_difference DESC, validation_id) AS rk FROM latest
)
SELECT metric_name, rk::INTEGER AS rank, validation_id, company_id, fiscal_year, pct_difference FROM r WHERE rk <= 10
