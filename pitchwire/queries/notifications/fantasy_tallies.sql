-- uses: standing_goals
WITH rosters AS (
    SELECT user_id, unnest(list_distinct(fantasy_players)) AS player_id FROM user_preferences
), credits AS (
    SELECT texts['scorer.player_id'] AS player_id, 'GOAL' AS credit FROM standing_goals
    UNION ALL SELECT texts['assist.player_id'], 'ASSIST' FROM standing_goals
    UNION ALL SELECT texts['player.player_id'], event_type FROM facts WHERE event_type IN ('YELLOW_CARD', 'RED_CARD')
)
SELECT user_id, count(DISTINCT player_id)::INTEGER AS roster_size,
       count(*) FILTER (credit = 'GOAL') AS goals, count(*) FILTER (credit = 'ASSIST') AS assists,
       count(*) FILTER (credit = 'YELLOW_CARD') AS yellow_cards, count(*) FILTER (credit = 'RED_CARD') AS red_cards
FROM rosters LEFT JOIN credits USING (player_id)
WHERE player_id IS NOT NULL
GROUP BY user_id
