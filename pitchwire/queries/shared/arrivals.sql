-- Each event with the latest pitch time among the earlier arrivals of its match.
-- uses: first_copies
SELECT *, max(occurred_at) OVER (PARTITION BY match_id ORDER BY sent_at, event_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
FROM first_copies
