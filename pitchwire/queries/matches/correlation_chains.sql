-- uses: first_copies
SELECT match_id, metadata.correlation_id AS correlation_id, count(*) AS events,
       list(event_id ORDER BY occurred_at, event_id) AS event_ids,
       list(event_type ORDER BY occurred_at, event_id) AS event_types,
       min(occurred_at) AS started_at, date_sub('millisecond', min(occurred_at), max(occurred_at)) AS span_ms
FROM first_copies
WHERE metadata.correlation_id != ''
GROUP BY ALL
