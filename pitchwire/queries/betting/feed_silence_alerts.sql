-- uses: first_copies
SELECT event_id, match_id, sent_at AS silent_from, sent_at + INTERVAL 300 SECOND AS alert_at,
       lead(sent_at) OVER feed AS resumed_at
FROM first_copies
WINDOW feed AS (PARTITION BY match_id ORDER BY sent_at, event_id)
QUALIFY coalesce(resumed_at, max(sent_at) OVER ()) > alert_at
    AND last_value(if(event_type IN ('KICK_OFF', 'HALF_TIME', 'FULL_TIME', 'MATCH_ABANDONED'), event_type, NULL)
                   IGNORE NULLS) OVER feed = 'KICK_OFF'
