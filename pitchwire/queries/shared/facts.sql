-- The first copies with their payload values by path, in one map per JSON type.
-- uses: first_copies
WITH leaves AS (
    SELECT event_id, fullkey[3:] AS path, type, atom ->> '$' AS value,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN atom::DOUBLE END AS number
    FROM first_copies, json_tree(payload)
), typed AS (
    SELECT event_id,
           map_from_entries(list((path, value)) FILTER (type = 'VARCHAR')) AS texts,
           map_from_entries(list((path, number))) AS numbers,
           map_from_entries(list((path, try_cast(number AS INTEGER))) FILTER (number = floor(number))) AS wholes,
           map_from_entries(list((path, value = 'true')) FILTER (type = 'BOOLEAN')) AS flags
    FROM leaves
    GROUP BY event_id
)
SELECT *, texts['team.side'] AS side,
       CASE event_type WHEN 'GOAL_SCORED' THEN 1 WHEN 'GOAL_DISALLOWED' THEN -1 END AS goal_step,
       CASE WHEN event_type IN ('GOAL_SCORED', 'PENALTY_MISSED') THEN numbers['expected_goals'] END AS shot_xg
FROM first_copies LEFT JOIN typed USING (event_id)
