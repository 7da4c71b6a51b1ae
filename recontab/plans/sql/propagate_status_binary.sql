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
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name
                                     ORDER BY checked_at DESC, validation_id DESC) AS rn
        FROM comparison_log) WHERE rn = 1
)
SELECT l.company_id, l.fiscal_year, l.fiscal_period, l.metric_name, l.extraction_method,
       CASE WHEN c.checked_at IS NOT NULL AND l.retrieved_at <= c.checked_at
            THEN CASE WHEN c.status = 'match' THEN 'validated_match' ELSE 'flagged_suspicious' END
            ELSE 'unvalidated' END AS validation_status
FROM loaded l LEFT JOIN latest c USING (company_id, fiscal_year, fiscal_period, metric_name)
