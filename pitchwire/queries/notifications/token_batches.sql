-- uses: push_dispatch_job
-- leaves out: tokens
WITH totals AS (
    SELECT event_id, platform, template_language, sum(len(tokens))::BIGINT AS total FROM push_dispatch_job GROUP BY ALL
)
SELECT event_id, platform, template_language, packed // 500 + 1 AS batch_no,
       least(total - packed, 500)::INTEGER AS token_count
FROM (SELECT *, unnest(range(0, total, 500)) AS packed FROM totals)
