-- uses: fused_payloads, violations
WITH RECURSIVE keyed AS (
    SELECT *, 'sha256:' || sha256(concat(match_id, ':', event_type, ':', match_minute, ':', coalesce(
               nullif(if(json_type(data, '$.scorer.player_id') = 'VARCHAR', data ->> '$.scorer.player_id', ''), ''),
               if(json_type(data, '$.player.player_id') = 'VARCHAR', data ->> '$.player.player_id', '')
           )))[:32] AS idempotency_key
    FROM fused_payloads
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY idempotency_key ORDER BY occurred_at, first_signal_id) AS place,
           row_number() OVER (PARTITION BY match_id ORDER BY occurred_at, first_signal_id) AS sequence_number
    FROM keyed
), walk AS (
    SELECT idempotency_key, place, occurred_at AS accepted_at, false AS duplicate FROM numbered WHERE place = 1
    UNION ALL
    SELECT next.idempotency_key, next.place,
           if(occurred_at < accepted_at + INTERVAL 600 SECOND, accepted_at, occurred_at),
           occurred_at < accepted_at + INTERVAL 600 SECOND
    FROM walk JOIN numbered AS next ON next.idempotency_key = walk.idempotency_key AND next.place = walk.place + 1
)
SELECT first_signal_id, event_id, match_id, event_type, occurred_at, sequence_number, source_system, confidence,
       idempotency_key,
       CASE WHEN duplicate THEN 'DUPLICATE'
            WHEN first_signal_id IN (SELECT id FROM violations WHERE origin = 'signal') THEN 'INVALID'
            ELSE 'PUBLISHED' END AS outcome
FROM numbered JOIN walk USING (idempotency_key, place)
