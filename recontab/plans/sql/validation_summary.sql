SELECT run_id, count(*) AS n_comparisons, count(*) FILTER (WHERE status = 'match') AS n_match,
       max(pct_difference) AS max_pct_difference
FROM comparison_log GROUP BY run_id
