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
), based AS (
    SELECT l.*, l.metric_value * s.factor AS v, s.base_unit AS u FROM loaded l LEFT JOIN unit_scales s USING (unit)
), sides AS (
    SELECT m.company_id, m.fiscal_year, m.fiscal_period, m.metric_name, m.v AS mv, m.u AS mu, x.v AS xv, x.u AS xu, p.v AS pv, p.u AS pu
    FROM based m JOIN based x USING (company_id, fiscal_year, fiscal_period, metric_name) JOIN based p USING (company_id, fiscal_year, fiscal_period, metric_name)
    WHERE m.extraction_method = 'manual' AND x.extraction_method = 'xbrl_api' AND p.extraction_method = 'pdf_table'
), agreed AS (
    SELECT *, coalesce(mu = xu AND abs(mv - xv) / greatest(abs(mv), 1) * 100 <= 0.5, false)::INT AS mx,
           coalesce(mu = pu AND abs(mv - pv) / greatest(abs(mv), 1) * 100 <= 0.5, false)::INT AS mp,
           coalesce(xu = pu AND abs(xv - pv) / greatest(abs(xv), 1) * 100 <= 0.5, false)::INT AS xp
    FROM sides
)
SELECT company_id, fiscal_year, fiscal_period, metric_name, mx + mp + xp AS n_agreeing_pairs,
       CASE WHEN mx + mp + xp <> 1 THEN NULL WHEN mx = 1 THEN 'pdf_table' WHEN mp = 1 THEN 'xbrl_api' ELSE 'manual' END AS odd_method,
       CASE WHEN mx + mp > 0 THEN 'manual' WHEN xp = 1 THEN 'xbrl_api' END AS settled_method,
       CASE WHEN mx + mp > 0 THEN mv WHEN xp = 1 THEN xv END AS settled_value,
       CASE WHEN mx + mp > 0 THEN mu WHEN xp = 1 THEN xu END AS base_unit
FROM agreed
