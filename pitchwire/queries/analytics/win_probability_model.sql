-- uses: facts
-- leaves out: p_home, p_draw, p_away
SELECT event_id, match_id,
       coalesce(list_reduce(list(goal_step) FILTER (goal_step != 0 AND side = 'HOME') OVER so_far,
                            lambda score, step: greatest(score + step, 0), 0), 0)
       - coalesce(list_reduce(list(goal_step) FILTER (goal_step != 0 AND side = 'AWAY') OVER so_far,
                              lambda score, step: greatest(score + step, 0), 0), 0) AS goal_diff,
       CASE WHEN status = 'FINISHED' THEN ['AWAY', 'DRAW', 'HOME'][sign(home_score - away_score) + 2] END AS label,
       CASE WHEN label IS NULL THEN 'SCORE' WHEN scheduled_at < '2025-11-01 00:00:00+00' THEN 'TRAIN' ELSE 'TEST' END
           AS split
FROM facts JOIN match_fixtures USING (match_id)
WHERE event_type IN ('KICK_OFF', 'GOAL_SCORED', 'GOAL_DISALLOWED', 'RED_CARD', 'HALF_TIME')
WINDOW so_far AS (PARTITION BY match_id ORDER BY occurred_at, event_id)
