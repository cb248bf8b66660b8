-- The revision only relaxes rules, so it leaves the old violations but for three kinds.
-- uses: dead_letter_routing_job, violations, json_records
WITH remaining AS (
    SELECT record_id, list_sort(list(path)) AS paths
    FROM violations JOIN json_records ON origin = 'record' AND id = record_id
    WHERE NOT (path = '$.source.system' AND rule = 'enum' AND (doc ->> path) = 'GPS_SENSORS'
               OR path = '$.event_type' AND rule = 'enum' AND (doc ->> path) = 'THROW_IN'
               OR path = '$.data.match_minute' AND rule = 'required')
    GROUP BY record_id
), rechecked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, paths IS NULL ORDER BY route != 'VALID', record_id) AS claim
    FROM dead_letter_routing_job LEFT JOIN remaining USING (record_id)
)
SELECT record_id, CASE WHEN route = 'CORRUPT' THEN route WHEN paths IS NOT NULL THEN 'INVALID'
                       WHEN claim > 1 THEN 'DUPLICATE' ELSE 'REPLAYED' END AS outcome,
       event_id, event_type, error_paths AS old_error_paths, coalesce(paths, []) AS error_paths
FROM rechecked
WHERE route != 'VALID'
