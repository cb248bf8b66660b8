-- The first rule that each field breaks, for JSON records and for fused events.
-- uses: json_records, fused_payloads, schema_rules
WITH checked_docs AS (
    SELECT 'record' AS origin, record_id AS id, event_type, doc FROM json_records WHERE doc IS NOT NULL
    UNION ALL
    SELECT 'signal', first_signal_id, event_type, json_object(
        'event_id', event_id, 'event_type', event_type, 'event_version', 1, 'match_id', match_id,
        'occurred_at', '', 'received_at', '', 'data', data,
        'source', json_object('system', source_system, 'confidence', confidence))
    FROM fused_payloads
), fields AS (
    SELECT origin, id, path, required, kind, nullif(json_type(doc, path), 'NULL') AS found, doc ->> path AS value,
           found IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number, try_cast(value AS DOUBLE) AS number
    FROM checked_docs
    JOIN schema_rules ON schema_rules.event_type IS NULL OR schema_rules.event_type = checked_docs.event_type
    WHERE (doc ->> '$.event_type') != '' AND json_type(doc, regexp_replace(path, '\.\w+$', '')) = 'OBJECT'
)
SELECT origin, id, path,
       CASE WHEN found IS NULL THEN if(required, 'required', NULL)
            WHEN NOT CASE WHEN kind = 'string' OR contains(kind, '|') THEN found = 'VARCHAR'
                          WHEN kind = 'boolean' THEN found = 'BOOLEAN'
                          WHEN kind = 'number' THEN is_number
                          WHEN kind = 'integer' THEN is_number AND number = floor(number)
                          ELSE found = 'OBJECT' END THEN 'type'
            WHEN contains(kind, '|') AND NOT list_contains(string_split(kind, '|'), value) THEN 'enum'
            WHEN path = '$.event_version' AND number < 1 OR path = '$.source.confidence' AND number < 0 THEN 'minimum'
            WHEN path = '$.source.confidence' AND number > 1 THEN 'maximum' END AS rule
FROM fields
WHERE rule IS NOT NULL
UNION ALL
SELECT origin, id, '$.event_type', 'required' FROM checked_docs WHERE coalesce(doc ->> '$.event_type', '') = ''
