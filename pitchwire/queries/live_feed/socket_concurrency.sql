-- uses: subscription_changes
WITH counted AS (
    SELECT *, (sum(change) OVER (PARTITION BY match_id ORDER BY acted_at, action_id))::BIGINT AS subscribers
    FROM subscription_changes
)
SELECT match_id, count(DISTINCT client_id) AS clients, count(*) FILTER (change = 1) AS subscriptions,
       max(subscribers) AS peak_subscribers, first(acted_at ORDER BY subscribers DESC, acted_at) AS peak_at,
       last(subscribers ORDER BY acted_at, action_id) AS still_open
FROM counted
GROUP BY match_id
