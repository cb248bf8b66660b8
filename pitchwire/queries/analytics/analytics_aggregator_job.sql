-- uses: facts
SELECT record_type, match_id, time_bucket(width, occurred_at) AS record_at, '' AS event_id, count(*) AS events,
       count(*) FILTER (event_type = 'GOAL_SCORED') AS goals,
       count(*) FILTER (event_type IN ('YELLOW_CARD', 'RED_CARD')) AS cards,
       count(*) FILTER (event_type = 'CORNER_KICK') AS corners,
       count(*) FILTER (event_type = 'SUBSTITUTION') AS substitutions,
       coalesce(sum(shot_xg) FILTER (side = 'HOME'), 0) AS home_xg,
       coalesce(sum(shot_xg) FILTER (side = 'AWAY'), 0) AS away_xg
FROM (SELECT *, unnest(['MINUTE', 'TREND']) AS record_type, unnest([INTERVAL 1 MINUTE, INTERVAL 5 MINUTE]) AS width
      FROM facts)
GROUP BY record_type, match_id, record_at
UNION ALL
SELECT 'XG', match_id, occurred_at, event_id, NULL, NULL, NULL, NULL, NULL,
       coalesce(sum(shot_xg) FILTER (side = 'HOME') OVER so_far, 0),
       coalesce(sum(shot_xg) FILTER (side = 'AWAY') OVER so_far, 0)
FROM facts
WHERE event_type IN ('GOAL_SCORED', 'PENALTY_MISSED')
WINDOW so_far AS (PARTITION BY match_id ORDER BY sent_at, event_id)
