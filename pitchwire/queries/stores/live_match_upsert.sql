-- uses: match_results
WITH updated AS (
    SELECT match_id, coalesce(live_status, status) AS status, coalesce(home, home_score) AS home_score,
           coalesce(away, away_score) AS away_score,
           (SELECT max(occurred_at) FROM first_copies WHERE match_id = match_fixtures.match_id) AS last_event_at
    FROM match_fixtures LEFT JOIN match_results USING (match_id)
)
SELECT updated.*, updated.status IS DISTINCT FROM kept.status OR updated.home_score IS DISTINCT FROM kept.home_score
                  OR updated.away_score IS DISTINCT FROM kept.away_score AS changed
FROM updated JOIN match_fixtures AS kept USING (match_id)
