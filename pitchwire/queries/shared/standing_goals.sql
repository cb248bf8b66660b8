-- Goals that are neither own goals nor disallowed.
-- uses: facts
SELECT *
FROM facts AS goal
WHERE event_type = 'GOAL_SCORED' AND texts['goal_type'] IS DISTINCT FROM 'OWN_GOAL'
  AND NOT EXISTS (SELECT 1 FROM facts WHERE event_type = 'GOAL_DISALLOWED' AND match_id = goal.match_id
                                        AND texts['original_goal_event_id'] = goal.event_id)
