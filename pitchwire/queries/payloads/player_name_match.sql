-- uses: facts
WITH typed AS (
    SELECT event_id, texts['team.team_id'] AS team_id, if(event_type = 'GOAL_SCORED', 'scorer', 'player') AS role,
           texts[role || '.name'] AS typed_name, texts[role || '.player_id'] AS typed_id
    FROM facts
    WHERE event_type IN ('GOAL_SCORED', 'YELLOW_CARD', 'RED_CARD') AND typed_name IS NOT NULL
), grams AS (
    SELECT name, list_distinct(flatten([
               [substring('  ' || word || ' ', i, 3) FOR i IN range(1, length(word) + 2)]
               FOR word IN regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')])) AS trigrams
    FROM (SELECT name FROM players UNION SELECT typed_name FROM typed)
), scored AS (
    SELECT event_id, player_id,
           len(list_intersect(a.trigrams, b.trigrams)) / greatest(len(list_distinct(a.trigrams || b.trigrams)), 1)
               AS similarity
    FROM typed JOIN players USING (team_id)
    JOIN grams AS a ON a.name = typed_name JOIN grams AS b ON b.name = players.name
    WHERE similarity >= 0.3
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY similarity DESC, player_id) = 1
)
SELECT event_id, typed_name, scored.player_id, similarity
FROM typed ANTI JOIN players ON players.player_id = typed_id LEFT JOIN scored USING (event_id)
