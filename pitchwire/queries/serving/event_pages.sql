-- uses: first_copies
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY sequence_number, event_id) AS place
    FROM first_copies
    WHERE sequence_number > 0
)
SELECT match_id, (place + 49) // 50 AS page_no, count(*)::INTEGER AS events, min(sequence_number) AS first_sequence,
       max(sequence_number) AS next_sequence, list(event_id ORDER BY place) AS event_ids
FROM placed
GROUP BY ALL
