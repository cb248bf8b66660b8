-- uses: facts
-- leaves out: data_json
SELECT match_id, wholes['match_minute'] AS match_minute, event_type, count(*) AS event_count
FROM facts
WHERE match_minute >= 0
GROUP BY ALL
