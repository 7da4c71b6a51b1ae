SELECT ingest_seq, coalesce(currency, 'USD') AS currency, 'unvalidated' AS validation_status, true AS is_current
FROM fact_batches
