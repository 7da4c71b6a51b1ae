WITH valid AS (
    SELECT b.* FROM fact_batches b
    WHERE b.company_id IN (SELECT company_id FROM issuers)
      AND b.raw_id IN (SELECT raw_id FROM filings)
      AND b.fiscal_year IS NOT NULL AND b.fiscal_period IS NOT NULL AND b.metric_name IS NOT NULL
      AND b.unit IS NOT NULL AND b.metric_value IS NOT NULL AND NOT isnan(b.metric_value)
      AND b.extraction_method IN ('manual', 'xbrl_api', 'pdf_table')
), f AS (
    SELECT *, first_value(metric_value) OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name,
              extraction_method ORDER BY ingest_seq) AS fv,
              last_value(metric_value) OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name,
              extraction_method ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lv
    FROM valid
)
SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, count(DISTINCT metric_value) AS n_versions,
       any_value(fv) AS first_value, any_value(lv) AS last_value,
       max(abs(metric_value - fv) / CASE WHEN abs(fv) > 1 THEN abs(fv) ELSE 1 END) AS max_rel_change
FROM f GROUP BY ALL HAVING count(DISTINCT metric_value) >= 2
