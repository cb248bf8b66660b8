-- Each match's score and status, with its events applied in pitch order.
-- uses: facts
SELECT match_id,
       coalesce(list_reduce(list(goal_step ORDER BY occurred_at, event_id) FILTER (goal_step != 0 AND side = 'HOME'),
                            lambda score, step: greatest(score + step, 0), 0), 0) AS home,
       coalesce(list_reduce(list(goal_step ORDER BY occurred_at, event_id) FILTER (goal_step != 0 AND side = 'AWAY'),
                            lambda score, step: greatest(score + step, 0), 0), 0) AS away,
       last(CASE event_type WHEN 'KICK_OFF' THEN 'LIVE' WHEN 'HALF_TIME' THEN 'HALF_TIME'
                            WHEN 'FULL_TIME' THEN 'FINISHED' ELSE 'ABANDONED' END ORDER BY occurred_at, event_id)
           FILTER (event_type IN ('KICK_OFF', 'HALF_TIME', 'FULL_TIME', 'MATCH_ABANDONED')) AS live_status
FROM facts
GROUP BY match_id
