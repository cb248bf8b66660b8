-- uses: first_copies
WITH reached AS (
    SELECT event_id, first_copies.match_id, token,
           min(date_sub('millisecond', occurred_at, attempted_at + to_milliseconds(coalesce(provider_ms, 0)))) AS ms
    FROM first_copies JOIN push_attempts USING (event_id)
    WHERE outcome = 'DELIVERED'
    GROUP BY ALL
)
SELECT event_id, match_id, count(*) AS devices, quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.99) AS p99_ms,
       max(ms) AS max_ms, count(*) FILTER (ms < 3000) AS within_budget
FROM reached
GROUP BY ALL
