-- uses: match_results
WITH declared AS (
    SELECT match_id,
           CASE event_type WHEN 'GOAL_SCORED' THEN 'score_after' WHEN 'GOAL_DISALLOWED' THEN 'score_reverted_to'
                ELSE 'current_score' END AS field,
           wholes[field || '.home'] AS declared_home, wholes[field || '.away'] AS declared_away
    FROM facts
    WHERE declared_home IS NOT NULL AND declared_away IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY occurred_at DESC, event_id DESC) = 1
)
SELECT match_id, home AS counted_home, away AS counted_away, declared_home, declared_away,
       home_score AS stored_home, away_score AS stored_away,
       abs(home - declared_home) + abs(away - declared_away) = 0 AS agrees_declared,
       abs(home - home_score) + abs(away - away_score) = 0 AS agrees_stored
FROM match_results LEFT JOIN declared USING (match_id) LEFT JOIN match_fixtures USING (match_id)
