-- uses: violations
-- leaves out: message
SELECT record_id, path, rule, event_type FROM json_records JOIN violations ON origin = 'record' AND id = record_id
