-- uses: wal_entries
WITH logged AS (
    SELECT gateway_id, event_id, bool_or(status = 'ACKNOWLEDGED') AS acknowledged,
           (SELECT count(*) FROM match_events WHERE event_id = wal_entries.event_id) AS topic_copies
    FROM wal_entries
    WHERE status IN ('PENDING', 'ACKNOWLEDGED')
    GROUP BY gateway_id, event_id
)
SELECT gateway_id, event_id, topic_copies,
       CASE WHEN acknowledged AND topic_copies > 0 THEN 'SAFE' WHEN acknowledged THEN 'LOST'
            WHEN topic_copies > 0 THEN 'WOULD_REPEAT' ELSE 'PENDING' END AS verdict
FROM logged
