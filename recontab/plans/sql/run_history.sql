WITH finals AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY finished_at DESC) AS rn
    FROM load_runs WHERE finished_at IS NOT NULL
), starts AS (SELECT run_id, min(started_at) AS started_at FROM load_runs GROUP BY run_id)
SELECT s.run_id, coalesce(f.status, 'running') AS status,
       strftime(timezone('UTC', s.started_at), '%Y-%m-%d %H:%M:%S') AS started,
       CASE WHEN f.run_id IS NULL THEN 0 ELSE f.records_ingested END AS records_ingested, CASE WHEN f.run_id IS NULL THEN 0 ELSE f.errors_count END AS errors_count
FROM starts s LEFT JOIN finals f ON s.run_id = f.run_id AND f.rn = 1
