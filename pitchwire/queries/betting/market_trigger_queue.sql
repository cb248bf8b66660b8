-- uses: odds_trigger_job
SELECT event_id, market, match_id, priority, suspend_markets AS suspend, triggered_at AS occurred_at,
       row_number() OVER (PARTITION BY match_id, market ORDER BY priority, triggered_at, event_id) AS queue_position
FROM (SELECT *, unnest(affected_markets) AS market FROM odds_trigger_job)
