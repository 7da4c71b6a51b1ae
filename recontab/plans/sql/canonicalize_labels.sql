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
SELECT raw_id, line_no, metric_name, current_value, prior_value FROM canonical
