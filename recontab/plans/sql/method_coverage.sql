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
per AS (
    SELECT company_id, fiscal_year, metric_name, count(*) AS k,
           bool_or(extraction_method = 'manual') AS hm, bool_or(extraction_method = 'xbrl_api') AS hx,
           bool_or(extraction_method = 'pdf_table') AS hp
    FROM loaded WHERE fiscal_period = 'FY' GROUP BY ALL
)
SELECT company_id, fiscal_year, count(*) FILTER (WHERE hm) AS n_manual, count(*) FILTER (WHERE hx) AS n_xbrl,
       count(*) FILTER (WHERE hp) AS n_pdf, count(*) FILTER (WHERE k >= 2) AS n_multi
FROM per GROUP BY ALL
