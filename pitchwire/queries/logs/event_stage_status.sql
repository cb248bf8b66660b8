-- uses: first_copies
SELECT event_id, event_type IS NOT NULL AS in_topic, event_type,
       last(status ORDER BY created_at NULLS FIRST, id) FILTER (stage = 'INGESTED') AS ingested,
       last(status ORDER BY created_at NULLS FIRST, id) FILTER (stage = 'ENRICHED') AS enriched,
       last(status ORDER BY created_at NULLS FIRST, id) FILTER (stage = 'NOTIFIED') AS notified,
       last(status ORDER BY created_at NULLS FIRST, id) FILTER (stage = 'STORED') AS stored,
       count(id) AS log_rows, count(*) FILTER (status = 'RETRY') AS retries
FROM first_copies FULL JOIN event_processing_log USING (event_id)
GROUP BY ALL
