WITH followed AS (
    SELECT DISTINCT user_id, match_id, scheduled_at,
           if(timezone IN (SELECT name FROM pg_timezone_names()), timezone, 'Europe/Paris') AS zone
    FROM (SELECT *, unnest(followed_teams) AS team_id FROM user_preferences)
    JOIN (SELECT *, unnest([home_team_id, away_team_id]) AS team_id FROM match_fixtures) USING (team_id)
    WHERE status IS NULL OR status = 'SCHEDULED'
)
SELECT user_id, match_id, zone, strftime(timezone(zone, scheduled_at), '%Y-%m-%d %H:%M') AS local_kickoff,
       date_sub('minute', timezone('UTC', scheduled_at), timezone(zone, scheduled_at))::INTEGER AS offset_minutes
FROM followed
