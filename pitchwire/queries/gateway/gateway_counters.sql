-- uses: edge_gateway_job
SELECT 'received' AS counter, source AS label, signal_type AS event_type, count(*) AS total
FROM raw_signals
GROUP BY ALL
UNION ALL
SELECT CASE outcome WHEN 'PUBLISHED' THEN 'produced' WHEN 'DUPLICATE' THEN 'deduplicated' ELSE 'validation_failed' END,
       '', event_type, count(*)
FROM edge_gateway_job
GROUP BY ALL
