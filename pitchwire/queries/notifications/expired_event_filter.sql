SELECT DISTINCT event_id, published_at, event_type, coalesce(metadata.ttl_seconds, 300) AS ttl_seconds,
       occurred_at + to_seconds(ttl_seconds) AS expires_at,
       date_sub('millisecond', occurred_at, published_at) AS age_ms, expires_at > published_at AS relevant
FROM match_events
WHERE published_at IS NOT NULL
