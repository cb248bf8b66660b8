-- uses: match_detail, event_pages, key_event_timeline, match_side_stats, shot_tracking, touches
-- leaves out: home_possession, away_possession
WITH measures AS (
    SELECT match_id, 'pages' AS measure FROM event_pages
    UNION ALL SELECT match_id, 'timeline' FROM key_event_timeline
    UNION ALL SELECT match_id, 'shot ' || side FROM shot_tracking
    UNION ALL SELECT match_id, 'on target ' || side FROM shot_tracking WHERE on_target
    UNION ALL SELECT match_id, 'foul ' || side FROM touches WHERE action = 'FOUL'
)
SELECT match_id, status, home_score, away_score, events,
       count(*) FILTER (measure = 'pages') AS pages, count(*) FILTER (measure = 'timeline') AS timeline_events,
       count(*) FILTER (measure = 'shot HOME') AS home_shots, count(*) FILTER (measure = 'shot AWAY') AS away_shots,
       count(*) FILTER (measure = 'on target HOME') AS home_shots_on_target,
       count(*) FILTER (measure = 'on target AWAY') AS away_shots_on_target,
       count(*) FILTER (measure = 'foul HOME') AS home_fouls, count(*) FILTER (measure = 'foul AWAY') AS away_fouls,
       coalesce(max(home_corners), 0) AS home_corners, coalesce(max(away_corners), 0) AS away_corners,
       coalesce(max(home_xg), 0) AS home_xg, coalesce(max(away_xg), 0) AS away_xg
FROM match_detail LEFT JOIN match_side_stats USING (match_id) LEFT JOIN measures USING (match_id)
GROUP BY ALL
