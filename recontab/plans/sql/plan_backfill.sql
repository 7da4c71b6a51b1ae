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
), full_years AS (
    SELECT DISTINCT company_id, fiscal_year, metric_name FROM loaded WHERE fiscal_period = 'FY'
), spans AS (
    SELECT company_id, unnest(range(min(fiscal_year), max(fiscal_year) + 1))::INT AS fiscal_year FROM full_years GROUP BY company_id
), missing AS (
    SELECT s.company_id, r.metric_name, s.fiscal_year
    FROM spans s CROSS JOIN (SELECT metric_name FROM metric_rules WHERE expected) r
    WHERE NOT EXISTS (SELECT 1 FROM full_years f WHERE f.company_id = s.company_id AND f.fiscal_year = s.fiscal_year
                      AND f.metric_name = r.metric_name)
), islands AS (
    SELECT *, fiscal_year - row_number() OVER (PARTITION BY company_id, metric_name ORDER BY fiscal_year) AS island FROM missing
), stretches AS (
    SELECT company_id, metric_name, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year
    FROM islands GROUP BY company_id, metric_name, island
)
SELECT s.company_id, s.metric_name, s.first_year, s.last_year,
       (SELECT count(DISTINCT f.source_url) FROM filings f WHERE f.company_id = s.company_id AND f.http_status = 200
        AND f.body IS NOT NULL AND f.fiscal_year BETWEEN s.first_year AND s.last_year) AS n_documents
FROM stretches s
