-- uses: arrivals
WITH judged AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, occurred_at) AS window_start,
           coalesce(frontier >= window_start + INTERVAL 65 SECOND, false) AS late
    FROM arrivals
)
SELECT match_id, window_start, count(*) FILTER (NOT late) AS events,
       count(*) FILTER (NOT late AND event_type = 'GOAL_SCORED') AS goals, count(*) FILTER (late) AS dropped_late
FROM judged
GROUP BY ALL
