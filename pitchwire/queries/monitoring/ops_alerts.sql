-- uses: event_latency_load, dead_letter_routing_job
SELECT 'SLOW_EVENTS' AS alert, time_bucket(INTERVAL 5 MINUTE, occurred_at) AS window_start, count(*)::DOUBLE AS observed
FROM event_latency_load WHERE stage = 'TOTAL' AND latency_ms > 2000 GROUP BY 2
UNION ALL
SELECT 'HIGH_P99', time_bucket(INTERVAL 5 MINUTE, occurred_at), round(quantile_cont(latency_ms, 0.99), 2) AS observed
FROM event_latency_load WHERE stage = 'TOTAL' GROUP BY 2 HAVING observed > 3000
UNION ALL
SELECT 'DEAD_LETTERS', time_bucket(INTERVAL 5 MINUTE, appended_at), count(*)
FROM dead_letter_routing_job JOIN topic_records USING (record_id) WHERE route != 'VALID' GROUP BY 2
UNION ALL
SELECT 'PUSH_FAILURES', time_bucket(INTERVAL 5 MINUTE, attempted_at),
       count(*) FILTER (outcome != 'DELIVERED') / count(*) AS observed
FROM push_attempts GROUP BY 2 HAVING observed > 0.05
