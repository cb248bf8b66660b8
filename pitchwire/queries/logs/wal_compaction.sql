-- uses: wal_entries
SELECT line_id, gateway_id, row_number() OVER (PARTITION BY gateway_id ORDER BY line_id) AS new_line_no, event_id, line
FROM wal_entries
ANTI JOIN (SELECT * FROM wal_entries WHERE status = 'ACKNOWLEDGED') USING (gateway_id, event_id)
