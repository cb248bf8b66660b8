-- uses: facts
-- leaves out: last_updated
SELECT match_id, min(competition.id) AS competition_id, timezone('UTC', min(occurred_at))::DATE AS match_date,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'GOAL_SCORED' AND side = 'HOME') AS goals_home,
       count(*) FILTER (event_type = 'GOAL_SCORED' AND side = 'AWAY') AS goals_away,
       count(*) FILTER (event_type = 'YELLOW_CARD') AS yellow_cards,
       count(*) FILTER (event_type = 'RED_CARD') AS red_cards,
       count(*) FILTER (event_type = 'SUBSTITUTION') AS substitutions,
       count(*) FILTER (event_type = 'PENALTY_AWARDED') AS penalties,
       avg(date_sub('millisecond', occurred_at, received_at)) AS avg_latency_ms,
       quantile_cont(date_sub('millisecond', occurred_at, received_at), 0.99) AS p99_latency_ms
FROM facts
GROUP BY match_id
