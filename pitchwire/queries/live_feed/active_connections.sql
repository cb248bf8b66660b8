WITH steps AS (
    SELECT acted_at, (action = 'connect')::INTEGER AS connected,
           connected - lag(connected, 1, 0) OVER (PARTITION BY client_id ORDER BY acted_at, action_id) AS step
    FROM socket_actions
    WHERE action IN ('connect', 'disconnect')
), levels AS (
    SELECT acted_at, sum(step)::BIGINT AS change, (sum(sum(step)) OVER (ORDER BY acted_at))::BIGINT AS clients
    FROM steps
    GROUP BY acted_at
    HAVING change != 0
), moved AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, acted_at) AS moved_in,
           greatest(max(clients), first(clients - change ORDER BY acted_at)) AS peak,
           last(clients ORDER BY acted_at) AS final
    FROM levels
    GROUP BY moved_in
), windows AS (
    SELECT unnest(generate_series(min(moved_in), max(moved_in), INTERVAL 5 MINUTE)) AS window_start FROM moved
)
SELECT window_start, if(window_start = moved_in, peak, final) AS peak_clients, final AS final_clients
FROM windows ASOF JOIN moved ON window_start >= moved_in
WHERE peak_clients > 0
