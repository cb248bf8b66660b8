-- uses: first_copies
WITH stated AS (
    SELECT *, CASE WHEN event_type IN ('KICK_OFF', 'GOAL_DISALLOWED') THEN 'OPEN'
                   WHEN event_type IN ('GOAL_SCORED', 'PENALTY_AWARDED', 'RED_CARD') THEN 'SUSPENDED'
                   WHEN event_type = 'FULL_TIME' THEN 'SETTLED' WHEN event_type = 'MATCH_ABANDONED' THEN 'VOID'
              END AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY match_id ORDER BY occurred_at, event_id) AS opens
    FROM first_copies
    WHERE state IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY match_id ORDER BY occurred_at, event_id) AS span_no FROM stated
)
SELECT match_id, span_no, state, min(event_id) FILTER (opens) AS opened_by, min(occurred_at) AS started_at,
       lead(min(occurred_at)) OVER (PARTITION BY match_id ORDER BY span_no) AS ended_at, count(*) AS events
FROM numbered
GROUP BY match_id, span_no, state
