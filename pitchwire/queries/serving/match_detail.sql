-- uses: match_results
WITH counted AS (
    SELECT match_id, count(*) AS events, count(*) FILTER (event_type IN ('YELLOW_CARD', 'RED_CARD')) AS cards,
           count(*) FILTER (event_type = 'CORNER_KICK') AS corners,
           last(event_id ORDER BY occurred_at, event_id) AS last_event_id
    FROM first_copies
    GROUP BY match_id
)
SELECT match_id, if(last_event_id IS NULL, 'WARM', 'HOT') AS tier, coalesce(live_status, status, 'SCHEDULED') AS status,
       home_team_name, away_team_name,
       coalesce(home, home_score, 0) AS home_score, coalesce(away, away_score, 0) AS away_score,
       coalesce(events, 0) AS events, coalesce(cards, 0) AS cards, coalesce(corners, 0) AS corners, last_event_id
FROM counted JOIN match_results USING (match_id) FULL JOIN match_fixtures USING (match_id)
