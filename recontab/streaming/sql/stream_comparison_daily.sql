-- Logged comparisons per UTC day of checked_at and status.
SELECT CAST(checked_at AS DATE) AS day, status, count(*) AS n
FROM comparison_log
GROUP BY ALL
