WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY published_at NULLS LAST) AS copy_no FROM match_events
), counted AS (
    SELECT 'received' AS metric, received_at AS counted_at, 60 AS width FROM copies WHERE copy_no = 1
    UNION ALL SELECT 'produced', published_at, 60 FROM copies WHERE copy_no = 1
    UNION ALL SELECT 'duplicate', published_at, 300 FROM copies WHERE copy_no > 1
)
SELECT metric, time_bucket(INTERVAL 15 SECOND, counted_at) - to_seconds(age) AS window_start, count(*) AS events,
       count(*) / max(width) AS per_second
FROM (SELECT *, unnest(range(0, width, 15)) AS age FROM counted WHERE counted_at IS NOT NULL)
GROUP BY ALL
