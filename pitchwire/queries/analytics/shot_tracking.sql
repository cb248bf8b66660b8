-- uses: touches, facts
SELECT touch_id, match_id, touched_at, side, player_id,
       CASE WHEN x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100 AND flight.duration_ms > 0
                 AND isfinite(flight.end_y) AND isfinite(flight.height_m)
            THEN sqrt(((100 - x) * 1.05) ** 2 + ((flight.end_y - y) * 0.68) ** 2 + flight.height_m ** 2)
                 / flight.duration_ms * 3600 END AS speed_kmh,
       CASE WHEN isfinite(flight.end_y) AND isfinite(flight.height_m)
            THEN abs(flight.end_y - 50) * 0.68 <= 3.66 AND flight.height_m <= 2.44 END AS on_target,
       (SELECT first(event_id ORDER BY occurred_at, event_id) FROM facts
        WHERE facts.match_id = touches.match_id AND facts.side = touches.side AND event_type = 'GOAL_SCORED'
          AND occurred_at BETWEEN touched_at AND touched_at + INTERVAL 5 SECOND) AS goal_event_id
FROM touches
WHERE action = 'SHOT'
