WITH k AS (
    SELECT ingest_seq, retrieved_at,
           max(retrieved_at) OVER (PARTITION BY company_id, fiscal_year, fiscal_period, metric_name, extraction_method
                                   ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
    FROM fact_batches
    WHERE company_id IS NOT NULL AND fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL
      AND metric_name IS NOT NULL AND extraction_method IS NOT NULL
)
SELECT ingest_seq, CAST(floor((epoch_us(before_max) - epoch_us(retrieved_at)) / 86400000000.0) AS BIGINT) AS lag_days
FROM k WHERE before_max > retrieved_at
