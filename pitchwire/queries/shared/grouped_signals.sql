-- Each signal with the opener of its five-second window, found by stepping through the group.
-- uses: signals
WITH RECURSIVE walk AS (
    SELECT fact, place, signal_id AS first_signal_id, signal_at AS opened_at FROM signals WHERE place = 1
    UNION ALL
    SELECT next.fact, next.place,
           if(signal_at > opened_at + INTERVAL 5 SECOND, signal_id, first_signal_id),
           if(signal_at > opened_at + INTERVAL 5 SECOND, signal_at, opened_at)
    FROM walk JOIN signals AS next ON next.fact = walk.fact AND next.place = walk.place + 1
)
SELECT * FROM signals JOIN walk USING (fact, place)
