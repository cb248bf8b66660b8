-- uses: facts
SELECT event_id, match_id, texts['team.team_id'] AS team_id, event_type = 'GOAL_SCORED' AS scored,
       numbers['coordinates.x'] AS x, numbers['coordinates.y'] AS y,
       CASE WHEN x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100
            THEN sqrt(pow((100 - x) * 1.05, 2) + pow((50 - y) * 0.68, 2)) END AS distance_m,
       shot_xg AS xg,
       CASE WHEN team_id IS NOT NULL
            THEN sum(coalesce(shot_xg, 0)) OVER (PARTITION BY match_id, team_id ORDER BY occurred_at, event_id)
       END AS team_xg
FROM facts
WHERE event_type IN ('GOAL_SCORED', 'PENALTY_MISSED')
