SELECT batch_id, retrieval_batch, method, pos::INTEGER AS source_pos, s.source_id, s.description, s.source_url,
       s.retrieved_at, s.publisher, s.filing_date, s.accession_number, s.cik
FROM (SELECT batch_id, retrieval_batch, method, unnest(sources) AS s, generate_subscripts(sources, 1) AS pos
      FROM source_manifests)
