WITH valid AS (
    SELECT b.* FROM fact_batches b
    WHERE b.company_id IN (SELECT company_id FROM issuers)
      AND b.raw_id IN (SELECT raw_id FROM filings)
      AND b.fiscal_year IS NOT NULL AND b.fiscal_period IS NOT NULL AND b.metric_name IS NOT NULL
      AND b.unit IS NOT NULL AND b.metric_value IS NOT NULL AND NOT isnan(b.metric_value)
      AND b.extraction_method IN ('manual', 'xbrl_api', 'pdf_table')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name,
                                 extraction_method ORDER BY ingest_seq) AS rn
    FROM valid
), loaded AS (
    SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, metric_value, unit,
           coalesce(currency, 'USD') AS currency, raw_id, ingest_seq, retrieved_at
    FROM ranked WHERE rn = 1
),
periods AS (SELECT DISTINCT company_id, fiscal_year, fiscal_period FROM loaded),
expected AS (SELECT metric_name FROM metric_rules WHERE expected),
missing AS (
    SELECT p.company_id, p.fiscal_year, p.fiscal_period, e.metric_name
    FROM periods p CROSS JOIN expected e
    WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.company_id = p.company_id AND l.fiscal_year = p.fiscal_year
                      AND l.fiscal_period = p.fiscal_period AND l.metric_name = e.metric_name)
)
SELECT p.company_id, p.fiscal_year, p.fiscal_period,
       coalesce(list_sort(list(m.metric_name) FILTER (WHERE m.metric_name IS NOT NULL)), []::VARCHAR[]) AS missing,
       count(m.metric_name)::INTEGER AS n_missing, count(m.metric_name) = 0 AS complete
FROM periods p LEFT JOIN missing m USING (company_id, fiscal_year, fiscal_period)
GROUP BY ALL
