-- uses: signals
SELECT line.signal_id, line.match_id, line.match_minute, line.signal_at, coded.signal_id AS coded_signal_id,
       date_sub('millisecond', line.signal_at, coded.signal_at) AS delay_ms,
       if(json_type(coded.payload, '$.data.scorer.player_id') = 'VARCHAR',
          coded.payload ->> '$.data.scorer.player_id', NULL) AS scorer_id
FROM signals AS line
LEFT JOIN signals AS coded
       ON coded.source = 'OPTA' AND coded.signal_type = 'GOAL_SCORED' AND coded.match_id = line.match_id
      AND coded.match_minute = line.match_minute
      AND coded.signal_at BETWEEN line.signal_at AND line.signal_at + INTERVAL 5 SECOND
WHERE line.source = 'HAWK_EYE' AND line.signal_type = 'GOAL_LINE_CROSSED'
QUALIFY row_number() OVER (PARTITION BY line.signal_id ORDER BY coded.signal_at, coded.signal_id) = 1
