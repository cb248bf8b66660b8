-- uses: facts
SELECT ruling.event_id, ruling.match_id, ruling.texts['original_goal_event_id'] AS goal_event_id,
       ruling.texts['reason'] AS reason, goal.event_id IS NOT NULL AS found,
       goal.texts['scorer.player_id'] AS scorer_id,
       date_sub('millisecond', goal.occurred_at, ruling.occurred_at) AS stood_ms, ruling.side = goal.side AS same_side
FROM facts AS ruling
LEFT JOIN facts AS goal ON goal.event_type = 'GOAL_SCORED' AND goal.match_id = ruling.match_id
                       AND goal.event_id = ruling.texts['original_goal_event_id']
WHERE ruling.event_type = 'GOAL_DISALLOWED'
