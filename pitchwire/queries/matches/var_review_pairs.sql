-- uses: facts
SELECT opened.event_id, opened.match_id, opened.texts['review_type'] AS review_type,
       opened.texts['original_event_id'] AS original_event_id, incident.event_type AS reviewed_type,
       ruling.event_id AS decision_event_id, ruling.texts['decision'] AS decision,
       date_sub('millisecond', opened.occurred_at, ruling.occurred_at) AS review_ms
FROM facts AS opened
LEFT JOIN facts AS incident
       ON incident.match_id = opened.match_id AND incident.event_id = opened.texts['original_event_id']
LEFT JOIN facts AS ruling
       ON ruling.event_type = 'VAR_DECISION' AND ruling.match_id = opened.match_id
      AND ruling.texts['original_event_id'] = opened.texts['original_event_id']
      AND ruling.occurred_at BETWEEN opened.occurred_at AND opened.occurred_at + INTERVAL 600 SECOND
WHERE opened.event_type = 'VAR_REVIEW_STARTED'
QUALIFY row_number() OVER (PARTITION BY opened.event_id ORDER BY ruling.occurred_at, ruling.event_id) = 1
