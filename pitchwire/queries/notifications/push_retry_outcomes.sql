SELECT event_id, token, count(*) AS attempts, count(*) FILTER (outcome = 'DELIVERED') AS deliveries,
       min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at,
       CASE WHEN deliveries > 0 THEN 'DELIVERED' WHEN bool_or(outcome = 'INVALID_TOKEN') THEN 'INVALID_TOKEN'
            WHEN attempts >= 3 THEN 'DEAD_LETTER' ELSE 'RETRY' END AS state,
       CASE WHEN state = 'RETRY' THEN last_attempt_at + to_seconds(pow(2, attempts - 1)) END AS next_attempt_at
FROM push_attempts
GROUP BY event_id, token
