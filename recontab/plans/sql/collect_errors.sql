WITH parsed AS (
WITH t AS (
    SELECT line_id,
           regexp_replace(company_id, '^\s+|\s+$', '', 'g') AS c, regexp_replace(fiscal_year, '^\s+|\s+$', '', 'g') AS y,
           regexp_replace(fiscal_period, '^\s+|\s+$', '', 'g') AS p, regexp_replace(metric_name, '^\s+|\s+$', '', 'g') AS m,
           regexp_replace(metric_value, '^\s+|\s+$', '', 'g') AS v, regexp_replace(unit, '^\s+|\s+$', '', 'g') AS u,
           regexp_replace(currency, '^\s+|\s+$', '', 'g') AS cur
    FROM release_rows
)
SELECT line_id, TRY_CAST(c AS BIGINT) AS company_id, TRY_CAST(y AS INTEGER) AS fiscal_year, p AS fiscal_period, m AS metric_name,
       TRY_CAST(v AS DOUBLE) AS metric_value, u AS unit, CASE WHEN cur IS NULL OR cur = '' THEN 'USD' ELSE cur END AS currency,
       'manual' AS extraction_method
FROM t
WHERE regexp_full_match(c, '[0-9]+') AND regexp_full_match(y, '[0-9]{4}') AND regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
), lines AS (
WITH rules AS (
    SELECT (SELECT map_from_entries(list((damaged, repaired))) FROM ligature_fixes) AS m,
           (SELECT list(word) FROM guard_words) AS g
), docs AS (
    SELECT raw_id, company_id, fiscal_year, regexp_extract_all(body, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+') AS toks
    FROM filings WHERE body IS NOT NULL AND source_type LIKE '%pdf'
), looked AS (
    SELECT d.raw_id, d.company_id, d.fiscal_year,
           list_transform(d.toks, lambda x: {
               'o': x,
               'cand': regexp_full_match(x, '[A-Za-z]+'),
               'exact': map_extract_value(r.m, x),
               'fb': CASE WHEN NOT coalesce(list_contains(r.g, lower(x)), false) THEN map_extract_value(r.m, lower(x)) END
           }) AS lk
    FROM docs d, rules r
), fixed AS (
    SELECT raw_id, company_id, fiscal_year,
           list_transform(lk, lambda s: {
               'o': s.o,
               'c': CASE WHEN s.cand AND s.exact IS NOT NULL THEN s.exact
                         WHEN s.cand AND s.fb IS NOT NULL THEN
                              CASE WHEN regexp_full_match(left(s.o, 1), '[A-Z]') THEN upper(left(s.fb, 1)) || substr(s.fb, 2)
                                   ELSE s.fb END
                         ELSE s.o END,
               'hit': s.cand AND (s.exact IS NOT NULL OR s.fb IS NOT NULL)
           }) AS fx
    FROM looked
), rep AS (
    SELECT raw_id, company_id, fiscal_year, array_to_string(list_transform(fx, lambda s: s.c), '') AS txt FROM fixed
), labs AS (
    SELECT list(label ORDER BY position) AS l FROM label_aliases
), split_lines AS (
    SELECT raw_id, company_id, fiscal_year, unnest(string_split(txt, chr(10))) AS line,
           generate_subscripts(string_split(txt, chr(10)), 1) AS ln
    FROM rep
), trimmed AS (
    SELECT raw_id, company_id, fiscal_year, ln, regexp_replace(line, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM split_lines
), chosen AS (
    SELECT x.*, list_filter(b.l, lambda lab: starts_with(x.t, lab)
                            AND NOT regexp_matches(substr(x.t, length(lab) + 1), '[A-Za-z]'))[1] AS label
    FROM trimmed x, labs b
), selected AS (
    SELECT raw_id, company_id, fiscal_year, ln::INTEGER AS line_no, label, substr(t, length(label) + 1) AS rest
    FROM chosen WHERE label IS NOT NULL
)
SELECT raw_id, line_no, label, rest FROM selected
), taken AS (
WITH rules AS (
    SELECT (SELECT map_from_entries(list((damaged, repaired))) FROM ligature_fixes) AS m,
           (SELECT list(word) FROM guard_words) AS g
), docs AS (
    SELECT raw_id, company_id, fiscal_year, regexp_extract_all(body, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+') AS toks
    FROM filings WHERE body IS NOT NULL AND source_type LIKE '%pdf'
), looked AS (
    SELECT d.raw_id, d.company_id, d.fiscal_year,
           list_transform(d.toks, lambda x: {
               'o': x,
               'cand': regexp_full_match(x, '[A-Za-z]+'),
               'exact': map_extract_value(r.m, x),
               'fb': CASE WHEN NOT coalesce(list_contains(r.g, lower(x)), false) THEN map_extract_value(r.m, lower(x)) END
           }) AS lk
    FROM docs d, rules r
), fixed AS (
    SELECT raw_id, company_id, fiscal_year,
           list_transform(lk, lambda s: {
               'o': s.o,
               'c': CASE WHEN s.cand AND s.exact IS NOT NULL THEN s.exact
                         WHEN s.cand AND s.fb IS NOT NULL THEN
                              CASE WHEN regexp_full_match(left(s.o, 1), '[A-Z]') THEN upper(left(s.fb, 1)) || substr(s.fb, 2)
                                   ELSE s.fb END
                         ELSE s.o END,
               'hit': s.cand AND (s.exact IS NOT NULL OR s.fb IS NOT NULL)
           }) AS fx
    FROM looked
), rep AS (
    SELECT raw_id, company_id, fiscal_year, array_to_string(list_transform(fx, lambda s: s.c), '') AS txt FROM fixed
), labs AS (
    SELECT list(label ORDER BY position) AS l FROM label_aliases
), split_lines AS (
    SELECT raw_id, company_id, fiscal_year, unnest(string_split(txt, chr(10))) AS line,
           generate_subscripts(string_split(txt, chr(10)), 1) AS ln
    FROM rep
), trimmed AS (
    SELECT raw_id, company_id, fiscal_year, ln, regexp_replace(line, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM split_lines
), chosen AS (
    SELECT x.*, list_filter(b.l, lambda lab: starts_with(x.t, lab)
                            AND NOT regexp_matches(substr(x.t, length(lab) + 1), '[A-Za-z]'))[1] AS label
    FROM trimmed x, labs b
), selected AS (
    SELECT raw_id, company_id, fiscal_year, ln::INTEGER AS line_no, label, substr(t, length(label) + 1) AS rest
    FROM chosen WHERE label IS NOT NULL
), vals AS (
    SELECT *, list_transform(regexp_extract_all(rest, '\(?\$?[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*-?\d[\d,]*(?:\.\d+)?\)?'), lambda tok: CASE WHEN starts_with(tok, '(') AND ends_with(tok, ')') THEN -1 ELSE 1 END * TRY_CAST(regexp_replace(translate(tok, '$,()', ''), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) AS v FROM selected
), rows AS (
    SELECT raw_id, company_id, fiscal_year, line_no, label,
           CASE WHEN len(v) = 2 THEN v[1] ELSE v[-2] END AS current_value,
           CASE WHEN len(v) = 2 THEN v[2] ELSE v[-1] END AS prior_value
    FROM vals WHERE len(v) = 2 OR len(v) >= 4
), canonical AS (
    SELECT r.raw_id, r.company_id, r.fiscal_year, r.line_no, a.metric_name, r.current_value, r.prior_value
    FROM rows r JOIN label_aliases a ON r.label = a.label
)
SELECT raw_id, line_no, label, current_value, prior_value FROM rows
), rejected AS (
-- Rejected incoming fact rows with the first broken rule: reference rules, then the domain rules in order.
-- The message and JSON context are free text and are not stated here.
WITH flagged AS (
    SELECT b.*,
           NOT EXISTS (SELECT 1 FROM issuers i WHERE i.company_id = b.company_id) AS unknown_company,
           NOT EXISTS (SELECT 1 FROM filings f WHERE f.raw_id = b.raw_id) AS unknown_document
    FROM fact_batches b
), typed AS (
    SELECT ingest_seq, company_id,
           CASE WHEN unknown_company THEN 'unknown_company'
                WHEN unknown_document THEN 'unknown_document'
                WHEN company_id IS NULL THEN 'null_company_id'
                WHEN raw_id IS NULL THEN 'null_raw_id'
                WHEN fiscal_year IS NULL THEN 'null_fiscal_year'
                WHEN fiscal_period IS NULL THEN 'null_fiscal_period'
                WHEN metric_name IS NULL THEN 'null_metric_name'
                WHEN metric_value IS NULL THEN 'null_metric_value'
                WHEN isnan(metric_value) THEN 'nan_metric_value'
                WHEN unit IS NULL THEN 'null_unit'
                WHEN extraction_method IS NULL THEN 'null_extraction_method'
                WHEN extraction_method NOT IN ('manual', 'xbrl_api', 'pdf_table') THEN 'bad_extraction_method'
           END AS error_type
    FROM flagged
)
SELECT ingest_seq, 'validation' AS stage, error_type, company_id FROM typed WHERE error_type IS NOT NULL
)
SELECT 'retrieval' AS stage, 'filings' AS source_table, raw_id AS record_id, NULL::INT AS line_no, 'HTTPError' AS error_type, company_id
FROM filings WHERE http_status IS DISTINCT FROM 200 OR body IS NULL
UNION ALL
SELECT 'parsing', 'release_rows', line_id, NULL, 'ParseError', NULL FROM release_rows ANTI JOIN parsed USING (line_id)
UNION ALL
SELECT 'parsing', 'filings', l.raw_id, l.line_no, 'ParseError', f.company_id
FROM lines l JOIN filings f USING (raw_id)
WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.raw_id = l.raw_id AND t.line_no = l.line_no)
UNION ALL
SELECT 'parsing', 'filings', raw_id, NULL, 'ParseError', company_id FROM filings
WHERE source_type = 'sec_api_json' AND http_status = 200 AND body IS NOT NULL
  AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT'
                   AND json_type(body::JSON, '$.fiscal_year') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND json_type(body::JSON, '$.facts') = 'OBJECT' END, false)
UNION ALL
SELECT 'validation', 'fact_batches', ingest_seq, NULL, error_type, company_id FROM rejected
