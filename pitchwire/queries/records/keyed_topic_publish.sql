-- uses: first_copies
-- leaves out: partition_no, record_value
SELECT event_id, match_id AS record_key,
       row_number() OVER (PARTITION BY match_id ORDER BY received_at, event_id) AS key_position,
       strftime(timezone('UTC', occurred_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS occurred_at_text
FROM first_copies
