-- uses: facts
SELECT event_id, match_id, event_type,
       count(*) FILTER (event_type = 'YELLOW_CARD' AND side = 'HOME') OVER so_far AS home_yellows,
       count(*) FILTER (event_type = 'YELLOW_CARD' AND side = 'AWAY') OVER so_far AS away_yellows,
       count(*) FILTER (event_type = 'RED_CARD' AND side = 'HOME') OVER so_far AS home_reds,
       count(*) FILTER (event_type = 'RED_CARD' AND side = 'AWAY') OVER so_far AS away_reds,
       count(*) FILTER (event_type = 'SUBSTITUTION' AND side = 'HOME') OVER so_far AS home_substitutions,
       count(*) FILTER (event_type = 'SUBSTITUTION' AND side = 'AWAY') OVER so_far AS away_substitutions,
       if(event_type = 'SUBSTITUTION' OR texts['player.player_id'] IS NULL, NULL,
          count(*) FILTER (event_type = 'YELLOW_CARD') OVER of_player) AS player_yellows
FROM facts
WHERE event_type IN ('YELLOW_CARD', 'RED_CARD', 'SUBSTITUTION')
WINDOW so_far AS (PARTITION BY match_id ORDER BY sent_at, event_id),
       of_player AS (PARTITION BY match_id, texts['player.player_id'] ORDER BY sent_at, event_id)
