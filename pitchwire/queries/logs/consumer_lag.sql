-- uses: first_copies
WITH waits AS (
    SELECT event_id, event_type, consumer, sent_at, min(created_at) FILTER (stage = consumer) AS reached_at
    FROM first_copies JOIN event_processing_log USING (event_id),
         (VALUES ('ENRICHED'), ('NOTIFIED'), ('STORED')) AS consumers(consumer)
    GROUP BY ALL
    HAVING coalesce(reached_at > sent_at, consumer != 'NOTIFIED' OR event_type IN (
        'GOAL_SCORED', 'GOAL_DISALLOWED', 'RED_CARD', 'PENALTY_AWARDED', 'VAR_DECISION', 'HALF_TIME', 'FULL_TIME'))
), levels AS (
    SELECT consumer AS stage, moment, sum(step)::BIGINT AS change,
           (sum(sum(step)) OVER (PARTITION BY consumer ORDER BY moment))::BIGINT AS waiting
    FROM (SELECT consumer, unnest([sent_at, reached_at]) AS moment, unnest([1, -1]) AS step FROM waits)
    WHERE moment IS NOT NULL
    GROUP BY consumer, moment
    HAVING change != 0
), moved AS (
    SELECT stage, time_bucket(INTERVAL 5 MINUTE, moment) AS moved_in,
           greatest(max(waiting), first(waiting - change ORDER BY moment)) AS peak,
           last(waiting ORDER BY moment) AS final
    FROM levels
    GROUP BY stage, moved_in
), windows AS (
    SELECT stage, unnest(generate_series(
        min(moved_in), greatest(max(moved_in), (SELECT max(created_at) FROM event_processing_log)), INTERVAL 5 MINUTE
    )) AS window_start
    FROM moved
    GROUP BY stage
)
SELECT windows.stage, window_start, if(window_start = moved_in, peak, final) AS peak_lag, final AS final_lag,
       peak_lag >= 100 AS alert
FROM windows ASOF JOIN moved ON windows.stage = moved.stage AND window_start >= moved_in
WHERE peak_lag > 0
