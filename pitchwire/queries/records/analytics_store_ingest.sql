-- uses: json_records
-- leaves out: data
WITH readable AS (
    SELECT *, [if(json_type(doc, path) = 'VARCHAR', doc ->> path, NULL) FOR path IN [
               '$.match_id', '$.competition.id', '$.source.system', '$.occurred_at', '$.received_at', '$.published_at'
           ]] AS texts,
           [if(contains(stated, ':'), try_cast(stated AS TIMESTAMPTZ), NULL) FOR stated IN texts[4:6]] AS times,
           try_cast((doc -> '$.sequence_number')::VARCHAR AS DOUBLE) AS stated_number
    FROM json_records
)
SELECT record_id, event_id, event_type, texts[1] AS match_id, texts[2] AS competition_id,
       times[1] AS occurred_at, times[2] AS received_at, times[3] AS published_at,
       if(stated_number % 1 = 0, try_cast(stated_number AS BIGINT), NULL) AS sequence_number,
       texts[3] AS source_system, try_cast((doc -> '$.source.confidence')::VARCHAR AS DOUBLE) AS source_confidence,
       timezone('UTC', occurred_at)::DATE AS occurred_date,
       date_sub('millisecond', occurred_at, received_at) AS processing_latency_ms,
       hour(timezone('UTC', occurred_at))::INTEGER AS hour_of_day,
       strftime(occurred_date, '%Y%m')::INTEGER AS occurred_month
FROM readable
WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND match_id IS NOT NULL AND occurred_at IS NOT NULL
  AND received_at IS NOT NULL
