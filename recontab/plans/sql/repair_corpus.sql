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
)
SELECT raw_id, txt AS repaired_text FROM rep
