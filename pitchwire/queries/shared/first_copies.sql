-- Each event's earliest-published copy, with its payload as JSON if it parses.
-- The sort key is never null, because DuckDB's top-n rewrite can pick the wrong row among null keys.
SELECT *, coalesce(published_at, received_at) AS sent_at, try_cast(data AS JSON) AS payload
FROM match_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY coalesce(published_at, 'infinity')) = 1
