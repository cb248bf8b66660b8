-- uses: edge_gateway_job
WITH published AS (
    SELECT edge_gateway_job.*, data ->> '$.team.side' AS side,
           CASE edge_gateway_job.event_type WHEN 'GOAL_SCORED' THEN 1 WHEN 'GOAL_DISALLOWED' THEN -1 END AS goal_step,
           [if(json_type(data, '$.' || role || '.player_id') = 'VARCHAR', data ->> ('$.' || role || '.player_id'), NULL)
            FOR role IN ['scorer', 'player', 'fouled_player', 'player_in']] AS ids
    FROM edge_gateway_job JOIN fused_payloads USING (first_signal_id)
    WHERE outcome = 'PUBLISHED'
), subjects AS (
    SELECT first_signal_id, match_id, event_type, sequence_number,
           unnest(['team ' || home_team_id, 'team ' || away_team_id, 'competition ' || competition_id,
                   'player ' || coalesce(ids[1], ids[2]), 'match ' || match_id]) AS subject
    FROM published LEFT JOIN match_fixtures USING (match_id)
), follows AS (
    SELECT user_id, coalesce(notification_level, 'ALL') AS level,
           unnest(flatten([['team ' || id FOR id IN followed_teams], ['match ' || id FOR id IN bet_matches],
                           ['competition ' || id FOR id IN followed_competitions],
                           ['player ' || id FOR id IN list_concat(followed_players, fantasy_players)]])) AS subject
    FROM user_preferences
), notified AS (
    SELECT first_signal_id
    FROM subjects JOIN follows USING (subject)
    WHERE event_type IN ('GOAL_SCORED', 'GOAL_DISALLOWED') AND level IN ('ALL', 'CRITICAL_ONLY', 'GOALS_ONLY')
       OR event_type = 'RED_CARD' AND level IN ('ALL', 'CRITICAL_ONLY')
       OR event_type IN ('PENALTY_AWARDED', 'VAR_DECISION', 'HALF_TIME', 'FULL_TIME') AND level = 'ALL'
    GROUP BY first_signal_id, match_id, sequence_number, user_id
    QUALIFY row_number() OVER (PARTITION BY match_id, user_id ORDER BY sequence_number) <= 10
)
SELECT first_signal_id, match_id, event_type, occurred_at, name AS player_name,
       coalesce(list_reduce(list(goal_step) FILTER (goal_step != 0 AND side = 'HOME') OVER so_far,
                            lambda score, step: greatest(score + step, 0), 0), 0) AS home_score,
       coalesce(list_reduce(list(goal_step) FILTER (goal_step != 0 AND side = 'AWAY') OVER so_far,
                            lambda score, step: greatest(score + step, 0), 0), 0) AS away_score,
       CASE WHEN event_type IN ('GOAL_SCORED', 'RED_CARD', 'PENALTY_AWARDED') THEN 1
            WHEN event_type IN ('GOAL_DISALLOWED', 'VAR_DECISION') THEN 2
            WHEN event_type IN ('PENALTY_MISSED', 'FULL_TIME') THEN 3
            WHEN event_type = 'HALF_TIME' THEN 4 WHEN event_type = 'SUBSTITUTION' THEN 5 END AS odds_priority,
       (SELECT count(*) FROM notified WHERE first_signal_id = published.first_signal_id) AS notified_users
FROM published LEFT JOIN players ON player_id = coalesce(ids[1], ids[2], ids[3], ids[4])
WINDOW so_far AS (PARTITION BY match_id ORDER BY sequence_number)
