-- uses: wal_entries
WITH owed AS (
    SELECT *, try_cast((doc -> '$.event.sequence_number')::VARCHAR AS DOUBLE) AS stated_number
    FROM wal_entries
    ANTI JOIN (SELECT * FROM wal_entries WHERE status = 'ACKNOWLEDGED') USING (gateway_id, event_id)
    WHERE status = 'PENDING'
    QUALIFY row_number() OVER (PARTITION BY gateway_id, event_id ORDER BY line_id) = 1
)
SELECT gateway_id, event_id, row_number() OVER (PARTITION BY gateway_id ORDER BY line_id) AS replay_no, line_id,
       try_cast(doc ->> '$.timestamp' AS TIMESTAMPTZ) AS logged_at,
       if(json_type(doc, '$.event.match_id') = 'VARCHAR', doc ->> '$.event.match_id', NULL) AS match_id,
       if(json_type(doc, '$.event.event_type') = 'VARCHAR', doc ->> '$.event.event_type', NULL) AS event_type,
       if(stated_number % 1 = 0, try_cast(stated_number AS INTEGER), NULL) AS sequence_number
FROM owed
