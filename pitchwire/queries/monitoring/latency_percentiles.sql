-- uses: event_latency_load
SELECT time_bucket(INTERVAL 5 MINUTE, occurred_at) AS window_start, stage, count(*) AS events,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM event_latency_load
GROUP BY ALL
