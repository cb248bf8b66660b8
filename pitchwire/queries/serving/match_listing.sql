SELECT match_id, competition_id,
       CASE WHEN status IN ('LIVE', 'HALF_TIME') THEN 'LIVE' WHEN status = 'FINISHED' THEN 'FINISHED'
            WHEN status IS NULL OR status = 'SCHEDULED' THEN 'UPCOMING' END AS listing,
       row_number() OVER (PARTITION BY competition_id, listing ORDER BY scheduled_at, match_id) AS list_position,
       count(*) OVER (PARTITION BY competition_id, listing) AS list_count,
       scheduled_at, home_team_name, away_team_name,
       coalesce(home_score, 0) AS home_score, coalesce(away_score, 0) AS away_score
FROM match_fixtures
WHERE listing IS NOT NULL
