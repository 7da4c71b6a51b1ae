-- Quality flags by check and year, a subtotal per check and a grand total.
WITH flags AS (SELECT * FROM (
    -- Every raised flag of the as-of time 2027-01-01, no row twice.
    WITH fresh AS (SELECT * FROM (
        WITH l AS (
            SELECT i.company_id, i.ticker, max(f.retrieved_at) AS last_pull
            FROM issuers i LEFT JOIN filings f ON f.company_id = i.company_id GROUP BY ALL
        ), d AS (
            SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_pull)) / 86400000000.0) AS BIGINT) AS days_since
            FROM l
        )
        SELECT company_id, ticker, last_pull, days_since,
               CASE WHEN last_pull IS NULL THEN 'never' WHEN days_since > 100 THEN 'stale' ELSE 'fresh' END AS outcome
        FROM d
    )),
    gm AS (SELECT * FROM (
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
        SELECT p.company_id, p.fiscal_year, p.fiscal_period, p.metric_value AS part_value, w.metric_value AS whole_value,
               CASE WHEN p.metric_value <= w.metric_value AND w.metric_value <> 0 THEN p.metric_value / w.metric_value * 100 END AS ratio_pct,
               p.metric_value > w.metric_value AS flagged
        FROM preferred p JOIN preferred w
          ON p.company_id = w.company_id AND p.fiscal_year = w.fiscal_year AND p.fiscal_period = w.fiscal_period
        WHERE p.metric_name = 'GrossProfit' AND w.metric_name = 'NetSales'
    )),
    inv AS (SELECT * FROM (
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
        SELECT p.company_id, p.fiscal_year, p.fiscal_period, p.metric_value AS part_value, w.metric_value AS whole_value,
               CASE WHEN p.metric_value <= w.metric_value AND w.metric_value <> 0 THEN p.metric_value / w.metric_value * 100 END AS ratio_pct,
               p.metric_value > w.metric_value AS flagged
        FROM preferred p JOIN preferred w
          ON p.company_id = w.company_id AND p.fiscal_year = w.fiscal_year AND p.fiscal_period = w.fiscal_period
        WHERE p.metric_name = 'Inventory' AND w.metric_name = 'TotalAssets'
    )),
    yoy AS (SELECT * FROM (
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
    )),
    missing AS (SELECT * FROM (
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
        expected AS (SELECT metric_name FROM metric_rules WHERE expected)
        SELECT p.company_id, p.fiscal_year, p.fiscal_period, e.metric_name
        FROM periods p CROSS JOIN expected e
        WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.company_id = p.company_id AND l.fiscal_year = p.fiscal_year
                          AND l.fiscal_period = p.fiscal_period AND l.metric_name = e.metric_name)
    )),
    ranges AS (SELECT * FROM (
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
        SELECT l.company_id, l.fiscal_year, l.fiscal_period, l.metric_name, l.extraction_method, l.metric_value,
               r.min_value, r.max_value,
               CASE WHEN l.metric_value < r.min_value THEN 'below_min' ELSE 'above_max' END AS reason
        FROM loaded l JOIN metric_rules r ON l.metric_name = r.metric_name
        WHERE l.metric_value < r.min_value OR l.metric_value > r.max_value
    ))
    SELECT DISTINCT * FROM (
        SELECT outcome AS "check", company_id, CAST(NULL AS INTEGER) AS fiscal_year, CAST(NULL AS VARCHAR) AS fiscal_period,
               CAST(NULL AS VARCHAR) AS metric_name, CAST(NULL AS VARCHAR) AS extraction_method
        FROM fresh WHERE outcome IN ('stale', 'never')
        UNION ALL SELECT 'gross_margin', company_id, fiscal_year, fiscal_period, NULL, NULL FROM gm WHERE flagged
        UNION ALL SELECT 'inventory_share', company_id, fiscal_year, fiscal_period, NULL, NULL FROM inv WHERE flagged
        UNION ALL SELECT 'yoy_swing', company_id, fiscal_year, fiscal_period, 'NetSales', NULL FROM yoy WHERE outcome = 'flagged'
        UNION ALL SELECT 'missing', company_id, fiscal_year, fiscal_period, metric_name, NULL FROM missing
        UNION ALL SELECT 'value_range', company_id, fiscal_year, fiscal_period, metric_name, extraction_method FROM ranges
    )
))
SELECT "check", fiscal_year, grouping(fiscal_year) = 1 AS is_subtotal, count(*) AS n
FROM flags GROUP BY ROLLUP ("check", fiscal_year)
