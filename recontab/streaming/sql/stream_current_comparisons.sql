WITH ordered AS (
    SELECT *, row_number() OVER newest AS back, count(*) OVER (PARTITION BY company_id, fiscal_year, fiscal_period,
           metric_name, value_source_a, value_source_b) AS n_checks, first_value(status) OVER newest AS last_status
    FROM comparison_log
    WINDOW newest AS (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name, value_source_a, value_source_b
                      ORDER BY checked_at DESC, validation_id DESC)
), marked AS (
    SELECT *, min(CASE WHEN status <> last_status THEN back END) OVER (PARTITION BY company_id, fiscal_year, fiscal_period,
           metric_name, value_source_a, value_source_b) AS broken
    FROM ordered
), since AS (
    SELECT company_id, fiscal_year, fiscal_period, metric_name, value_source_a, value_source_b, min(checked_at) AS status_since
    FROM marked WHERE broken IS NULL OR back < broken GROUP BY ALL
)
SELECT company_id, fiscal_year, fiscal_period, metric_name, value_source_a, value_source_b, validation_id, value_a, value_b,
       pct_difference, status, checked_at, status_since, n_checks
FROM marked JOIN since USING (company_id, fiscal_year, fiscal_period, metric_name, value_source_a, value_source_b)
WHERE back = 1
