-- uses: facts
WITH named AS (
    SELECT *, coalesce(texts['team.team_id'], texts['team_awarded.team_id']) AS team_id,
           coalesce(texts['scorer.player_id'], texts['player.player_id'], texts['fouled_player.player_id'],
                    texts['player_in.player_id']) AS player_id
    FROM facts
)
SELECT event_id, match_id, event_type, occurred_at, player_id, players.name AS player_name, jersey_number,
       position AS player_position, photo_url, named.team_id, teams.name AS team_name, logo_url,
       coalesce(list_reduce(list(goal_step) FILTER (goal_step != 0 AND side = 'HOME') OVER so_far,
                            lambda score, step: greatest(score + step, 0), 0), 0) AS home_score,
       coalesce(list_reduce(list(goal_step) FILTER (goal_step != 0 AND side = 'AWAY') OVER so_far,
                            lambda score, step: greatest(score + step, 0), 0), 0) AS away_score,
       coalesce(last_value(CASE event_type WHEN 'KICK_OFF' THEN 'FIRST_HALF' WHEN 'HALF_TIME' THEN 'HALF_TIME_BREAK'
                                WHEN 'FULL_TIME' THEN 'POST_MATCH' END IGNORE NULLS) OVER so_far,
                'PRE_MATCH') AS match_period,
       coalesce(last_value(wholes['match_minute'] IGNORE NULLS) OVER so_far, 0) AS current_minute
FROM named LEFT JOIN players USING (player_id) LEFT JOIN teams ON teams.team_id = named.team_id
WINDOW so_far AS (PARTITION BY match_id ORDER BY sent_at, event_id)
