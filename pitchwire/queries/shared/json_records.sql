-- The JSON records, with their value as a document if it is one JSON object.
WITH parsed AS (
    SELECT *, try_cast(try(decode(record_value)) AS JSON) AS parsed_value
    FROM topic_records
    WHERE record_value IS NULL OR NOT starts_with(hex(record_value), '00')
)
SELECT record_id, appended_at, if(json_type(parsed_value) = 'OBJECT', parsed_value, NULL) AS doc,
       if(json_type(doc, '$.event_id') = 'VARCHAR', doc ->> '$.event_id', NULL) AS event_id,
       if(json_type(doc, '$.event_type') = 'VARCHAR', doc ->> '$.event_type', NULL) AS event_type
FROM parsed
