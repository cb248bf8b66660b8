-- Each touch of the ball once, as its row with the lowest id.
SELECT * FROM ball_touches
WHERE touch_id IN (SELECT min(touch_id) FROM ball_touches GROUP BY match_id, touched_at, action, side, player_id)
