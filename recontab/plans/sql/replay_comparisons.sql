WITH valid AS (
    SELECT b.* FROM fact_batches b
    WHERE b.company_id IN (SELECT company_id FROM issuers)
      AND b.raw_id IN (SELECT raw_id FROM filings)
      AND b.fiscal_year IS NOT NULL AND b.fiscal_period IS NOT NULL AND b.metric_name IS NOT NULL
      AND b.unit IS NOT NULL AND b.metric_value IS NOT NULL AND NOT isnan(b.metric_value)
      AND b.extraction_method IN ('manual', 'xbrl_api', 'pdf_table')
), evidence AS (
    SELECT c.validation_id, v.extraction_method, arg_max(v.metric_value, (v.retrieved_at, v.ingest_seq)) AS value,
           arg_max(v.raw_id, (v.retrieved_at, v.ingest_seq)) AS raw_id
    FROM comparison_log c JOIN valid v ON v.company_id = c.company_id AND v.fiscal_year = c.fiscal_year
     AND v.fiscal_period = c.fiscal_period AND v.metric_name = c.metric_name AND v.retrieved_at <= c.checked_at
    GROUP BY c.validation_id, v.extraction_method
), sides AS (
    SELECT c.validation_id, a.value AS known_a, a.raw_id AS raw_id_a, b.value AS known_b, b.raw_id AS raw_id_b, c.status,
           abs(a.value - b.value) / greatest(abs(a.value), 1) * 100 AS pct
    FROM comparison_log c
    LEFT JOIN evidence a ON a.validation_id = c.validation_id AND a.extraction_method = c.value_source_a
    LEFT JOIN evidence b ON b.validation_id = c.validation_id AND b.extraction_method = c.value_source_b
), replayed AS (
    SELECT *, CASE WHEN known_a IS NULL THEN 'missing_a' WHEN known_b IS NULL THEN 'missing_b' WHEN pct = 0 THEN 'match'
                   WHEN pct <= 0.5 THEN 'minor_diff' ELSE 'mismatch' END AS replayed_status
    FROM sides
)
SELECT validation_id, known_a, raw_id_a, known_b, raw_id_b, status, replayed_status, replayed_status = status AS reproduced
FROM replayed
