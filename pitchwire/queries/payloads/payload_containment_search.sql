-- uses: facts
SELECT 'away_headers' AS search, event_id, match_id, event_type
FROM facts WHERE texts['body_part'] = 'HEAD' AND side = 'AWAY'
UNION ALL
SELECT 'monitor_overturns', event_id, match_id, event_type
FROM facts WHERE texts['decision'] = 'OVERTURNED' AND flags['on_field_review']
UNION ALL
SELECT 'one_all', event_id, match_id, event_type
FROM facts WHERE numbers['score_after.home'] = 1 AND numbers['score_after.away'] = 1
UNION ALL
SELECT 'unassisted', event_id, match_id, event_type
FROM facts WHERE json_type(payload, '$.assist') = 'NULL'
