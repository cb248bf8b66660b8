-- uses: facts
-- leaves out: predicted_xg
SELECT event_id, CASE WHEN shot_xg BETWEEN 0 AND 1 THEN shot_xg END AS label,
       CASE WHEN label IS NULL THEN 'SCORE' WHEN occurred_at < '2025-11-01 00:00:00+00' THEN 'TRAIN' ELSE 'TEST' END
           AS split
FROM facts
WHERE event_type IN ('GOAL_SCORED', 'PENALTY_MISSED')
  AND numbers['coordinates.x'] BETWEEN 0 AND 100 AND numbers['coordinates.y'] BETWEEN 0 AND 100
