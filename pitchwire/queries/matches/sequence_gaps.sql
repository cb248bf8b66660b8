SELECT match_id, number + 1 AS gap_start, lead(number) OVER (PARTITION BY match_id ORDER BY number) - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing
FROM (SELECT DISTINCT match_id, sequence_number::BIGINT AS number FROM match_events WHERE sequence_number IS NOT NULL)
QUALIFY missing > 0
