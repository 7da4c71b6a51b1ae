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
s AS (
    SELECT company_id, fiscal_period, fiscal_year, metric_value AS value,
           lag(fiscal_year) OVER w AS prev_year, lag(metric_value) OVER w AS prev_value
    FROM loaded WHERE extraction_method = 'manual' AND metric_name = 'NetSales'
    WINDOW w AS (PARTITION BY company_id, fiscal_period ORDER BY fiscal_year)
), o AS (
    SELECT *, CASE WHEN prev_year IS NULL THEN 'first' WHEN fiscal_year - prev_year > 3 THEN 'skipped'
                   WHEN prev_value = 0 THEN 'zero_base'
                   WHEN abs((value - prev_value) / prev_value * 100) > 50 THEN 'flagged' ELSE 'passes' END AS outcome
    FROM s
)
SELECT company_id, fiscal_period, fiscal_year, prev_year, value, prev_value,
       CASE WHEN outcome IN ('flagged', 'passes') THEN (value - prev_value) / prev_value * 100 END AS change_pct, outcome
FROM o
