-- One nested record per issuer with loaded facts: figures by year, latest comparisons, source documents.
WITH loaded AS (SELECT * FROM (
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
)),
pref AS (SELECT * FROM (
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
    ), preferred AS (
        SELECT company_id, fiscal_year, fiscal_period, metric_name, extraction_method, metric_value, validation_status
        FROM with_status WHERE pos = 1
    )
    SELECT * FROM preferred
)),
per_year AS (
    SELECT company_id, CAST(fiscal_year AS VARCHAR) AS year_text,
           map_from_entries(list((metric_name, {'value': metric_value, 'validation_status': validation_status}))) AS m
    FROM pref WHERE fiscal_period = 'FY'
    GROUP BY company_id, fiscal_year
),
by_year AS (
    SELECT company_id, map_from_entries(list((year_text, m))) AS metrics FROM per_year GROUP BY company_id
),
latest AS (SELECT * FROM (
    SELECT validation_id, company_id, fiscal_year, fiscal_period, metric_name, value_source_a, value_source_b,
           value_a, value_b, pct_difference, status, checked_at
    FROM (SELECT *, row_number() OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name, value_source_a,
                                       value_source_b ORDER BY checked_at DESC, validation_id DESC) AS rn
          FROM comparison_log)
    WHERE rn = 1
)),
validations AS (
    SELECT company_id,
           list({'fiscal_year': fiscal_year, 'metric_name': metric_name, 'value_source_a': value_source_a,
                 'value_a': value_a, 'value_source_b': value_source_b, 'value_b': value_b,
                 'pct_difference': pct_difference, 'status': status}
                ORDER BY fiscal_year, metric_name, value_source_a, value_source_b, value_a NULLS FIRST,
                         value_b NULLS FIRST, pct_difference NULLS FIRST, status) AS validations
    FROM latest GROUP BY company_id
),
sources AS (
    SELECT company_id,
           list({'raw_id': raw_id, 'source_type': source_type, 'source_url': source_url,
                 'retrieved_at': retrieved_at, 'fiscal_year': fiscal_year, 'fiscal_period': fiscal_period}
                ORDER BY raw_id) AS sources
    FROM filings GROUP BY company_id
)
SELECT i.company_id, i.ticker, i.company_name,
       coalesce(b.metrics, MAP {}) AS metrics_by_year,
       coalesce(v.validations, []) AS validations,
       coalesce(s.sources, []) AS sources
FROM issuers i
JOIN (SELECT DISTINCT company_id FROM loaded) f USING (company_id)
LEFT JOIN by_year b USING (company_id)
LEFT JOIN validations v USING (company_id)
LEFT JOIN sources s USING (company_id)
