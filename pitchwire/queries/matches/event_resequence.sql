-- uses: first_copies
SELECT event_id, match_id, sequence_number AS old_sequence, row_number() OVER earlier AS new_sequence,
       coalesce(sequence_number <= max(sequence_number) OVER earlier, false) AS out_of_order
FROM first_copies
WINDOW earlier AS (PARTITION BY match_id ORDER BY occurred_at, sequence_number NULLS LAST, event_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
