-- uses: first_copies
WITH staged AS (
    SELECT *, unnest(['GATEWAY', 'BROKER', 'TOTAL']) AS stage, unnest([occurred_at, received_at, occurred_at]) AS since,
           unnest([received_at, published_at, published_at]) AS till
    FROM first_copies
)
SELECT event_id, stage, match_id, event_type, source.stadium_gateway_id AS gateway_id, occurred_at,
       strftime(timezone('UTC', occurred_at), '%Y%m%d')::INTEGER AS occurred_day,
       date_sub('millisecond', since, till) AS latency_ms
FROM staged
WHERE till IS NOT NULL
