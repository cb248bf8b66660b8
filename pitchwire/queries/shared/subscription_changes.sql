-- The actions that add a client to a match's subscribers (+1) or remove it (-1).
WITH followed AS (
    SELECT DISTINCT client_id, match_id FROM socket_actions WHERE match_id != ''
), applied AS (
    SELECT client_id, followed.match_id, acted_at, action_id, (action IN ('connect', 'subscribe'))::INTEGER AS is_in
    FROM followed JOIN socket_actions USING (client_id)
    WHERE action = 'disconnect'
       OR action IN ('connect', 'subscribe', 'unsubscribe') AND socket_actions.match_id = followed.match_id
)
SELECT *, is_in - lag(is_in, 1, 0) OVER (PARTITION BY client_id, match_id ORDER BY acted_at, action_id) AS change
FROM applied
QUALIFY change != 0
