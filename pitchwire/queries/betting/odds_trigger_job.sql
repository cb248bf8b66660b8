-- uses: first_copies
SELECT event_id, event_type, match_id, occurred_at AS triggered_at,
       CASE WHEN event_type IN ('GOAL_SCORED', 'RED_CARD', 'PENALTY_AWARDED') THEN 1
            WHEN event_type IN ('GOAL_DISALLOWED', 'VAR_DECISION') THEN 2
            WHEN event_type IN ('PENALTY_MISSED', 'FULL_TIME') THEN 3
            WHEN event_type = 'HALF_TIME' THEN 4 WHEN event_type = 'SUBSTITUTION' THEN 5 END AS priority,
       CASE event_type
            WHEN 'GOAL_SCORED' THEN ['MATCH_RESULT', 'OVER_UNDER', 'CORRECT_SCORE', 'NEXT_GOAL_SCORER',
                                     'BOTH_TEAMS_SCORE', 'HANDICAP']
            WHEN 'RED_CARD' THEN ['MATCH_RESULT', 'TOTAL_CARDS', 'HANDICAP']
            WHEN 'PENALTY_AWARDED' THEN ['MATCH_RESULT', 'NEXT_GOAL_SCORER', 'CORRECT_SCORE']
            WHEN 'FULL_TIME' THEN ['ALL_MARKETS'] ELSE ['MATCH_RESULT'] END AS affected_markets,
       priority = 1 AS suspend_markets, data AS event_data
FROM first_copies
WHERE priority IS NOT NULL
