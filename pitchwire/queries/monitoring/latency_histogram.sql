-- uses: event_latency_load
SELECT event_type, le, count(*) FILTER (latency_ms <= le::DOUBLE) AS events,
       coalesce(sum(latency_ms) FILTER (latency_ms <= le::DOUBLE), 0)::BIGINT AS sum_ms
FROM (SELECT *, unnest(['1', '5', '10', '25', '50', '100', '250', '500', '1000', '+Inf']) AS le
      FROM event_latency_load WHERE stage = 'BROKER')
GROUP BY event_type, le
