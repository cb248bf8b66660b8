-- uses: facts
SELECT event_id, match_id, event_type,
       texts[CASE event_type WHEN 'GOAL_SCORED' THEN 'scorer' WHEN 'PENALTY_AWARDED' THEN 'fouled_player'
                  WHEN 'SUBSTITUTION' THEN 'player_in' ELSE 'player' END || '.player_id'] AS player_id,
       texts[if(event_type = 'PENALTY_AWARDED', 'team_awarded.team_id', 'team.team_id')] AS team_id,
       texts[if(event_type = 'PENALTY_AWARDED', 'team_awarded.side', 'team.side')] AS side,
       wholes['match_minute'] AS match_minute, texts['match_period'] AS match_period,
       coalesce(wholes['added_time'], 0) AS added_time,
       coalesce(texts['reason'], CASE WHEN event_type = 'SUBSTITUTION' THEN 'TACTICAL' END) AS reason,
       coalesce(flags['var_reviewed'], CASE WHEN event_type IN ('GOAL_SCORED', 'PENALTY_AWARDED') THEN false END)
           AS var_reviewed,
       coalesce(flags['is_second_yellow'], CASE WHEN event_type = 'YELLOW_CARD' THEN false END) AS is_second_yellow,
       numbers['coordinates.x'] AS x, numbers['coordinates.y'] AS y
FROM facts
WHERE event_type IN ('GOAL_SCORED', 'PENALTY_AWARDED', 'YELLOW_CARD', 'RED_CARD', 'SUBSTITUTION')
