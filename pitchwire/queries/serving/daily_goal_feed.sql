-- uses: facts
SELECT event_id, timezone('UTC', occurred_at)::DATE AS event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY occurred_at, event_id) AS day_position,
       occurred_at, match_id, competition_id, home_team_name, away_team_name, texts['scorer.player_id'] AS scorer_id
FROM facts LEFT JOIN match_fixtures USING (match_id)
WHERE event_type = 'GOAL_SCORED'
