-- Every notifiable event with every user who is in at least one of its segments.
-- uses: facts
WITH notifiable AS (
    SELECT *, coalesce(texts['scorer.player_id'], texts['player.player_id']) AS player_id
    FROM facts LEFT JOIN match_fixtures USING (match_id)
    WHERE event_type IN ('GOAL_SCORED', 'GOAL_DISALLOWED', 'RED_CARD', 'PENALTY_AWARDED', 'VAR_DECISION',
                         'HALF_TIME', 'FULL_TIME')
), subjects AS (
    SELECT event_id, match_id, event_type, sent_at,
           unnest(['TEAM', 'TEAM', 'COMPETITION', 'PLAYER', 'FANTASY', 'BETTOR']) AS segment,
           unnest([home_team_id, away_team_id, competition_id, player_id, player_id, match_id]) AS subject
    FROM notifiable
), follows AS (
    SELECT user_id, 'TEAM' AS segment, unnest(followed_teams) AS subject FROM user_preferences
    UNION ALL SELECT user_id, 'COMPETITION', unnest(followed_competitions) FROM user_preferences
    UNION ALL SELECT user_id, 'PLAYER', unnest(followed_players) FROM user_preferences
    UNION ALL SELECT user_id, 'FANTASY', unnest(fantasy_players) FROM user_preferences
    UNION ALL SELECT user_id, 'BETTOR', unnest(bet_matches) FROM user_preferences
)
SELECT event_id, match_id, event_type, sent_at, user_id, notification_level, language,
       CASE WHEN event_type IN ('GOAL_SCORED', 'GOAL_DISALLOWED', 'RED_CARD') THEN 'critical'
            WHEN event_type IN ('PENALTY_AWARDED', 'VAR_DECISION') THEN 'high' ELSE 'normal' END AS priority,
       list_sort(list(DISTINCT segment)) AS segments
FROM subjects JOIN follows USING (segment, subject) JOIN user_preferences USING (user_id)
GROUP BY ALL
