WITH spent AS (
    SELECT stage, CASE stage WHEN 'INGESTED' THEN 50 WHEN 'ENRICHED' THEN 150 WHEN 'NOTIFIED' THEN 100 END AS budget_ms,
           timezone('UTC', min(created_at))::DATE AS log_day, sum(processing_time_ms)::BIGINT AS spent_ms
    FROM event_processing_log
    WHERE processing_time_ms IS NOT NULL AND created_at IS NOT NULL
    GROUP BY event_id, stage
)
SELECT log_day, stage, budget_ms, count(*) AS events, count(*) FILTER (spent_ms > budget_ms) AS over_budget,
       over_budget / count(*) AS over_share, max(spent_ms) AS worst_ms
FROM spent
WHERE budget_ms IS NOT NULL
GROUP BY log_day, stage, budget_ms
