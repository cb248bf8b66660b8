-- uses: first_copies
WITH event_catalog(event_type, priority, notify, odds_impact) AS (VALUES
    ('GOAL_SCORED', 'CRITICAL', true, 'SUSPEND'),
    ('GOAL_DISALLOWED', 'CRITICAL', true, 'RESUME'),
    ('MATCH_ABANDONED', 'CRITICAL', true, 'VOID'),
    ('PENALTY_AWARDED', 'HIGH', true, 'SUSPEND'),
    ('RED_CARD', 'HIGH', true, 'SUSPEND'),
    ('VAR_REVIEW_STARTED', 'HIGH', true, 'PENDING'),
    ('VAR_DECISION', 'HIGH', true, 'VARIABLE'),
    ('YELLOW_CARD', 'NORMAL', false, 'MINOR'),
    ('KICK_OFF', 'NORMAL', false, 'OPEN'),
    ('HALF_TIME', 'NORMAL', true, 'ADJUST'),
    ('FULL_TIME', 'NORMAL', true, 'SETTLE'),
    ('SUBSTITUTION', 'LOW', false, 'MINOR'),
    ('INJURY_STOPPAGE', 'LOW', false, 'NONE')
)
SELECT event_id, match_id, event_type, priority, coalesce(notify, false) AS notify, odds_impact
FROM first_copies LEFT JOIN event_catalog USING (event_type)
