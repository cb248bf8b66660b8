-- uses: first_copies
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY event_type, event_version) AS version_events
    FROM first_copies
    WHERE json_type(payload) = 'OBJECT'
), members AS (
    SELECT used.*, key AS field, type
    FROM used, json_each(payload)
    QUALIFY row_number() OVER (PARTITION BY event_id, key ORDER BY id DESC) = 1
)
SELECT event_type, event_version, field,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS events, count(*) / max(version_events) AS share,
       min(occurred_at) AS first_seen, max(occurred_at) AS last_seen
FROM members
GROUP BY ALL
