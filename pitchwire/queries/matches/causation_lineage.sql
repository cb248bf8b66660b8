-- Walks from the ends of the chains to their effects; what is never reached lies on or behind a circle.
-- uses: first_copies
WITH RECURSIVE links AS (
    SELECT event_id, event_type, nullif(metadata.causation_id, '') AS cause FROM first_copies
), walk AS (
    SELECT event_id, if(cause IS NULL, 'ROOTED', 'BROKEN') AS ending, event_id AS root_event_id,
           event_type AS root_type, 0 AS depth
    FROM links
    WHERE cause IS NULL OR cause NOT IN (SELECT event_id FROM links)
    UNION ALL
    SELECT links.event_id, ending, root_event_id, root_type, depth + 1 FROM walk JOIN links ON cause = walk.event_id
)
SELECT event_id, coalesce(ending, 'CYCLE') AS state, root_event_id, root_type, depth
FROM links LEFT JOIN walk USING (event_id)
