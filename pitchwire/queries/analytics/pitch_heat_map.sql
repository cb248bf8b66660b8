-- uses: facts
WITH located AS (
    SELECT coalesce(texts['team.team_id'], texts['team_awarded.team_id']) AS team_id,
           numbers['coordinates.x'] AS x, numbers['coordinates.y'] AS y
    FROM facts
    WHERE team_id IS NOT NULL AND x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100
)
SELECT team_id, least(floor(x / 10), 9)::INTEGER AS cell_x, least(floor(y / 10), 9)::INTEGER AS cell_y,
       count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY team_id) AS share
FROM located
GROUP BY team_id, cell_x, cell_y
