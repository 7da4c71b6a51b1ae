WITH RECURSIVE nodes AS (
    SELECT company_id, upper(trim(ticker)) AS t, cik FROM issuers
), links AS (
    SELECT a.company_id AS src, b.company_id AS dst
    FROM nodes a JOIN nodes b ON a.t = b.t OR (a.cik IS NOT NULL AND a.cik = b.cik)
), reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
), groups AS (
    SELECT src AS company_id, min(dst) AS group_id FROM reach GROUP BY src
), loaded AS (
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
)
SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, metric_value, unit, currency,
       raw_id, ingest_seq, retrieved_at, 'unvalidated' AS validation_status, true AS is_current
FROM loaded
)
SELECT g.group_id AS company_id, fiscal_year, fiscal_period, metric_name, extraction_method,
       arg_min(metric_value, ingest_seq) AS metric_value, arg_min(unit, ingest_seq) AS unit, arg_min(raw_id, ingest_seq) AS raw_id,
       min(ingest_seq) AS ingest_seq, arg_min(l.company_id, ingest_seq) AS source_company_id, count(*) AS n_registrations,
       min(metric_value) <> max(metric_value) AS has_conflict
FROM loaded l JOIN groups g ON l.company_id = g.company_id
GROUP BY g.group_id, fiscal_year, fiscal_period, metric_name, extraction_method
