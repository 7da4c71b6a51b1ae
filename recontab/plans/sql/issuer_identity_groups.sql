-- Connected components of issuers linked by trimmed upper-case ticker or equal non-null CIK.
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
)
SELECT company_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
