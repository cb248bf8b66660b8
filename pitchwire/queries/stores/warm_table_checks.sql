SELECT 'event_id_unique' AS check_name, count(*) AS checked_rows, count(*) - count(DISTINCT event_id) AS violations
FROM match_events
UNION ALL
SELECT 'idempotency_key_unique', count(*),
       count(nullif(metadata.idempotency_key, '')) - count(DISTINCT nullif(metadata.idempotency_key, ''))
FROM match_events
UNION ALL
SELECT 'sequence_present', count(*), count(*) - count(sequence_number) FROM match_events
UNION ALL
SELECT 'data_present', count(*), count(*) - count(data) FROM match_events
UNION ALL
SELECT 'match_known', count(*), count(*) FILTER (match_id NOT IN (SELECT match_id FROM match_fixtures))
FROM match_events
UNION ALL
SELECT 'status_domain', count(*),
       count(*) FILTER (status NOT IN ('SCHEDULED', 'LIVE', 'HALF_TIME', 'FINISHED', 'ABANDONED', 'POSTPONED'))
FROM match_fixtures
UNION ALL
SELECT 'defaults_filled', count(*), count(*) FILTER (status IS NULL OR home_score IS NULL OR away_score IS NULL)
FROM match_fixtures
UNION ALL
SELECT 'teams_known', count(*), count(*) FILTER (home_team_id NOT IN (SELECT team_id FROM teams)
                                              OR away_team_id NOT IN (SELECT team_id FROM teams))
FROM match_fixtures
UNION ALL
SELECT 'club_known', count(*), count(team_id) FILTER (team_id NOT IN (SELECT team_id FROM teams)) FROM players
UNION ALL
SELECT 'level_domain', count(*),
       count(*) FILTER (notification_level NOT IN ('ALL', 'GOALS_ONLY', 'CRITICAL_ONLY', 'NONE'))
FROM user_preferences
UNION ALL
SELECT 'follows_known', (SELECT count(*) FROM user_preferences), count(DISTINCT user_id)
FROM (SELECT user_id, unnest(followed_teams) AS team_id FROM user_preferences) ANTI JOIN teams USING (team_id)
WHERE team_id IS NOT NULL
