-- uses: first_copies
WITH checked AS (
    SELECT *, CASE WHEN match_id NOT IN (SELECT match_id FROM match_fixtures) THEN 'NO_MATCH'
                   WHEN sequence_number IS NULL THEN 'NO_SEQUENCE' WHEN payload IS NULL THEN 'BAD_DATA' END AS fault
    FROM first_copies JOIN (SELECT event_id, count(*) AS copies FROM match_events GROUP BY event_id) USING (event_id)
), keyed AS (
    SELECT *, CASE WHEN fault IS NULL AND metadata.idempotency_key != '' THEN nullif(first_value(event_id) OVER (
                  PARTITION BY fault, metadata.idempotency_key ORDER BY received_at, event_id), event_id)
              END AS kept_event_id
    FROM checked
)
SELECT event_id, match_id, copies, coalesce(fault, if(kept_event_id IS NULL, 'STORED', 'DUPLICATE_KEY')) AS outcome,
       kept_event_id
FROM keyed
