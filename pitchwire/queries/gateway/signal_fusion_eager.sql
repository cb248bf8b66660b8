-- uses: signals
WITH RECURSIVE walk AS (
    SELECT fact, place, struct_pack(signal_id, signal_at, source) AS opener, confidence >= 0.8 AS emitted
    FROM signals
    WHERE place = 1
    UNION ALL
    SELECT fact, place, if(joins, opener, struct_pack(signal_id, signal_at, source)),
           confidence >= 0.8 OR (joins AND source != opener.source)
    FROM (SELECT next.*, opener, NOT emitted AND next.signal_at <= opener.signal_at + INTERVAL 5 SECOND AS joins
          FROM walk JOIN signals AS next ON next.fact = walk.fact AND next.place = walk.place + 1)
)
SELECT opener.signal_id AS first_signal_id, match_id, category, match_minute, min(signal_at) AS occurred_at,
       if(bool_or(emitted), max(signal_at), min(signal_at) + INTERVAL 5 SECOND) AS emitted_at,
       count(*) AS signals, list_sort(list(DISTINCT source)) AS sources,
       CASE WHEN max(confidence) >= 0.8 THEN 'HIGH_CONFIDENCE' WHEN bool_or(emitted) THEN 'MULTI_SOURCE'
            ELSE 'EXPIRED' END AS emit_reason
FROM signals JOIN walk USING (fact, place)
GROUP BY ALL
