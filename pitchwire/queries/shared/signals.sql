-- Signals with their match, minute and category, numbered within each such group.
WITH parsed AS (
    SELECT * REPLACE (try_cast(payload AS JSON) AS payload, coalesce(confidence, 1) AS confidence) FROM raw_signals
), keyed AS (
    SELECT *,
           if(json_type(payload, '$.match_id') = 'VARCHAR', payload ->> '$.match_id', 'unknown') AS match_id,
           try_cast((payload -> '$.match_minute')::VARCHAR AS DOUBLE) AS stated_minute,
           coalesce(if(stated_minute % 1 = 0, try_cast(stated_minute AS INTEGER), NULL), 0) AS match_minute,
           CASE WHEN signal_type IN ('GOAL_LINE_CROSSED', 'GOAL_SCORED', 'GOAL_DETECTED', 'GOAL_CONFIRMED') THEN 'GOAL'
                WHEN signal_type IN ('PENALTY_AWARDED', 'PENALTY_SIGNAL') THEN 'PENALTY'
                WHEN signal_type IN ('CARD_SHOWN', 'YELLOW_CARD', 'RED_CARD') THEN 'CARD'
                WHEN signal_type = 'VAR_REVIEW' THEN 'VAR' END AS known_category,
           coalesce(known_category, signal_type) AS category,
           CASE known_category WHEN 'GOAL' THEN 'GOAL_SCORED' WHEN 'PENALTY' THEN 'PENALTY_AWARDED'
                WHEN 'VAR' THEN 'VAR_REVIEW_STARTED'
                WHEN 'CARD' THEN if(json_type(payload, '$.card_type') = 'VARCHAR', payload ->> '$.card_type',
                                    'YELLOW_CARD')
                ELSE signal_type END AS event_type
    FROM parsed
)
SELECT *, dense_rank() OVER (ORDER BY match_id, category, match_minute) AS fact,
       row_number() OVER (PARTITION BY match_id, category, match_minute ORDER BY signal_at, signal_id) AS place
FROM keyed
