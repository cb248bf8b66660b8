-- uses: facts
SELECT event_id, match_id,
       row_number() OVER (PARTITION BY match_id ORDER BY occurred_at, sequence_number NULLS LAST, event_id)
           AS timeline_no,
       event_type, wholes['match_minute'] AS match_minute, coalesce(wholes['added_time'], 0) AS added_time, side,
       name AS player_name,
       event_type = 'GOAL_SCORED' AND EXISTS (
           SELECT 1 FROM facts WHERE event_type = 'GOAL_DISALLOWED' AND match_id = shown.match_id
                                 AND texts['original_goal_event_id'] = shown.event_id) AS disallowed
FROM facts AS shown
LEFT JOIN players ON player_id = texts[CASE event_type WHEN 'GOAL_SCORED' THEN 'scorer'
                                            WHEN 'SUBSTITUTION' THEN 'player_in' ELSE 'player' END || '.player_id']
WHERE event_type IN ('GOAL_SCORED', 'YELLOW_CARD', 'RED_CARD', 'SUBSTITUTION')
