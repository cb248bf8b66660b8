-- uses: enrichment_job
SELECT match_id,
       last(home_score ORDER BY sent_at, event_id) AS home_score,
       last(away_score ORDER BY sent_at, event_id) AS away_score,
       last(match_period ORDER BY sent_at, event_id) AS match_period,
       last(current_minute ORDER BY sent_at, event_id) AS current_minute,
       coalesce(list(texts['scorer.player_id'] ORDER BY sent_at, event_id)
                    FILTER (event_type = 'GOAL_SCORED' AND texts['scorer.player_id'] IS NOT NULL), []) AS scorers,
       count(*) AS events, count(*) FILTER (event_type IN ('YELLOW_CARD', 'RED_CARD')) AS cards,
       count(*) FILTER (event_type = 'SUBSTITUTION') AS substitutions
FROM facts JOIN enrichment_job USING (event_id, match_id, event_type)
GROUP BY match_id
