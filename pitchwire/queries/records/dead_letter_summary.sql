-- uses: violations
SELECT event_type, coalesce(path, '$') AS path, coalesce(rule, 'parse') AS rule, count(*) AS records,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen, min(record_id) AS example_record_id
FROM json_records LEFT JOIN violations ON origin = 'record' AND id = record_id
WHERE doc IS NULL OR id IS NOT NULL
GROUP BY ALL
