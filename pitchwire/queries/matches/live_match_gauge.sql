-- uses: first_copies
WITH changes AS (
    SELECT occurred_at, (event_type = 'KICK_OFF')::INTEGER AS live,
           live - lag(live, 1, 0) OVER (PARTITION BY match_id ORDER BY occurred_at, event_id) AS change
    FROM first_copies
    WHERE event_type IN ('KICK_OFF', 'HALF_TIME', 'FULL_TIME', 'MATCH_ABANDONED')
)
SELECT occurred_at AS changed_at, (sum(sum(change)) OVER (ORDER BY occurred_at))::BIGINT AS live_matches
FROM changes
GROUP BY occurred_at
HAVING sum(change) != 0
