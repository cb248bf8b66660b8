-- uses: facts
SELECT match_id,
       count(*) FILTER (side = 'HOME' AND event_type = 'GOAL_SCORED') AS home_goals,
       count(*) FILTER (side = 'AWAY' AND event_type = 'GOAL_SCORED') AS away_goals,
       count(*) FILTER (side = 'HOME' AND event_type = 'CORNER_KICK') AS home_corners,
       count(*) FILTER (side = 'AWAY' AND event_type = 'CORNER_KICK') AS away_corners,
       count(*) FILTER (side = 'HOME' AND event_type = 'FREE_KICK') AS home_free_kicks,
       count(*) FILTER (side = 'AWAY' AND event_type = 'FREE_KICK') AS away_free_kicks,
       count(*) FILTER (side = 'HOME' AND event_type = 'OFFSIDE') AS home_offsides,
       count(*) FILTER (side = 'AWAY' AND event_type = 'OFFSIDE') AS away_offsides,
       count(*) FILTER (side = 'HOME' AND event_type IN ('YELLOW_CARD', 'RED_CARD')) AS home_cards,
       count(*) FILTER (side = 'AWAY' AND event_type IN ('YELLOW_CARD', 'RED_CARD')) AS away_cards,
       coalesce(sum(shot_xg) FILTER (side = 'HOME'), 0) AS home_xg,
       coalesce(sum(shot_xg) FILTER (side = 'AWAY'), 0) AS away_xg
FROM facts
GROUP BY match_id
