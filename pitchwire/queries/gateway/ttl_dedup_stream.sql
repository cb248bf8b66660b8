-- uses: first_copies
WITH RECURSIVE numbered AS (
    SELECT event_id, match_id, event_type, metadata.idempotency_key AS idempotency_key, received_at,
           row_number() OVER (PARTITION BY metadata.idempotency_key ORDER BY received_at, event_id) AS place
    FROM first_copies
), walk AS (
    SELECT idempotency_key, place, received_at AS accepted_at, event_id AS accepted_id
    FROM numbered
    WHERE place = 1 AND idempotency_key != ''
    UNION ALL
    SELECT next.idempotency_key, next.place,
           if(received_at < accepted_at + INTERVAL 600 SECOND, accepted_at, received_at),
           if(received_at < accepted_at + INTERVAL 600 SECOND, accepted_id, event_id)
    FROM walk JOIN numbered AS next ON next.idempotency_key = walk.idempotency_key AND next.place = walk.place + 1
)
SELECT * EXCLUDE (place)
FROM numbered
WHERE coalesce(idempotency_key, '') = '' OR event_id IN (SELECT accepted_id FROM walk)
