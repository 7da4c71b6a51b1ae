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
), ranked_src AS (
    SELECT *, CASE extraction_method WHEN 'manual' THEN 1 WHEN 'xbrl_api' THEN 2 ELSE 3 END AS mrank,
           row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name
                              ORDER BY CASE extraction_method WHEN 'manual' THEN 1 WHEN 'xbrl_api' THEN 2 ELSE 3 END) AS pos,
           count(*) OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name) AS n_src
    FROM loaded
), pairs AS (
    SELECT a.company_id, a.fiscal_year, a.fiscal_period, a.metric_name,
           a.extraction_method AS value_source_a, a.metric_value AS value_a,
           b.extraction_method AS value_source_b, b.metric_value AS value_b
    FROM ranked_src a JOIN ranked_src b
      ON a.company_id = b.company_id AND a.fiscal_year = b.fiscal_year
     AND a.fiscal_period = b.fiscal_period AND a.metric_name = b.metric_name
    WHERE a.pos = 1 AND b.pos = 2
), classified AS (
    SELECT *, abs(value_a - value_b) / (CASE WHEN abs(value_a) > 1 THEN abs(value_a) ELSE 1 END) * 100 AS pct
    FROM pairs
), key_status AS (
    SELECT company_id, fiscal_year, fiscal_period, metric_name,
           CASE WHEN pct = 0 THEN 'validated_match' WHEN pct <= 0.5 THEN 'flagged_suspicious'
                ELSE 'validated_mismatch' END AS key_status
    FROM classified
), with_status AS (
    SELECT r.*, coalesce(k.key_status, 'unvalidated') AS validation_status
    FROM ranked_src r LEFT JOIN key_status k USING (company_id, fiscal_year, fiscal_period, metric_name)
)
SELECT 1::BIGINT AS run_id, company_id, fiscal_year, fiscal_period, metric_name, value_source_a, value_a,
       value_source_b, value_b, pct AS pct_difference,
       CASE WHEN pct = 0 THEN 'match' WHEN pct <= 0.5 THEN 'minor_diff' ELSE 'mismatch' END AS status,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS checked_at
FROM classified
