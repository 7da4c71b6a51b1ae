-- Unknown lower-case PDF words with exactly one vocabulary word among their ligature insertions.
WITH tokens AS (
    SELECT source_type, lower(t) AS word
    FROM (SELECT source_type, unnest(regexp_extract_all(body, '[\p{L}\p{N}_]+')) AS t
          FROM filings WHERE body IS NOT NULL)
    WHERE regexp_full_match(t, '[A-Za-z]+')
), vocab AS (
    SELECT DISTINCT word FROM tokens WHERE source_type = 'sec_10k_htm'
), pdf AS (
    SELECT word, count(*) AS n_occurrences FROM tokens WHERE ends_with(source_type, 'pdf') GROUP BY word
), unknown AS (
    SELECT * FROM pdf WHERE word NOT IN (SELECT word FROM vocab)
), positions AS (
    SELECT word, unnest(generate_series(0, length(word))) AS i FROM unknown
), candidates AS (
    SELECT DISTINCT p.word, substr(p.word, 1, p.i) || l.lig || substr(p.word, p.i + 1) AS candidate
    FROM positions p CROSS JOIN (VALUES ('fi'), ('fl'), ('ff'), ('ffi')) l(lig)
), hits AS (
    SELECT c.word, count(*) AS n, min(c.candidate) AS repaired
    FROM candidates c JOIN vocab v ON c.candidate = v.word GROUP BY c.word
)
SELECT h.word AS damaged, h.repaired, u.n_occurrences
FROM hits h JOIN unknown u USING (word) WHERE h.n = 1
