-- uses: facts
WITH roles AS (
    SELECT *, unnest(['scorer', 'assist', 'player', 'fouled_player', 'fouling_player', 'player_in', 'player_out'])
              AS role
    FROM facts
)
SELECT event_id, role, match_id, texts[role || '.player_id'] AS player_id, players.player_id IS NOT NULL AS known,
       name AS player_name, team_id AS club_id, competition_id,
       CASE WHEN team_id = home_team_id THEN away_team_id WHEN team_id = away_team_id THEN home_team_id END
           AS opponent_id
FROM roles
LEFT JOIN players ON players.player_id = texts[role || '.player_id']
LEFT JOIN match_fixtures USING (match_id)
WHERE texts[role || '.player_id'] IS NOT NULL
