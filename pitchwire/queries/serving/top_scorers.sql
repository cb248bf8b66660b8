-- uses: standing_goals
WITH tallies AS (
    SELECT competition_id, texts['scorer.player_id'] AS player_id, count(*) AS goals
    FROM standing_goals JOIN match_fixtures USING (match_id)
    WHERE player_id IS NOT NULL
    GROUP BY ALL
)
SELECT competition_id, player_id,
       row_number() OVER (PARTITION BY competition_id ORDER BY goals DESC, player_id)::INTEGER AS scorer_rank,
       name AS player_name, goals
FROM tallies LEFT JOIN players USING (player_id)
QUALIFY scorer_rank <= 10
