-- The log lines that are entries.
SELECT line_id, gateway_id, line, doc, doc ->> '$.status' AS status, doc ->> '$.event_id' AS event_id
FROM (SELECT *, try_cast(line AS JSON) AS doc FROM wal_lines)
WHERE json_type(doc, '$.status') = 'VARCHAR' AND json_type(doc, '$.event_id') = 'VARCHAR'
