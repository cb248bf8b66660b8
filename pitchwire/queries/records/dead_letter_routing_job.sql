-- uses: violations
SELECT record_id, CASE WHEN doc IS NULL THEN 'CORRUPT' WHEN paths IS NULL THEN 'VALID' ELSE 'INVALID' END AS route,
       event_id, event_type, coalesce(paths, []) AS error_paths
FROM json_records
LEFT JOIN (SELECT id, list_sort(list(path)) AS paths FROM violations WHERE origin = 'record' GROUP BY id)
       ON id = record_id
