-- uses: facts
WITH offers AS (
    SELECT match_id, market, line, selection, last(odds ORDER BY quoted_at NULLS FIRST, quote_id) AS odds
    FROM opening_odds
    WHERE isfinite(odds) AND odds > 1 AND isfinite(line) AND (
        market IN ('CORRECT_SCORE', 'NEXT_GOAL_SCORER')
        OR market = 'MATCH_RESULT' AND selection IN ('HOME', 'DRAW', 'AWAY')
        OR market = 'HANDICAP' AND selection IN ('HOME', 'AWAY')
        OR market IN ('OVER_UNDER', 'TOTAL_CARDS') AND selection IN ('OVER', 'UNDER')
        OR market = 'BOTH_TEAMS_SCORE' AND selection IN ('YES', 'NO'))
    GROUP BY ALL
), played AS (
    SELECT *, row_number() OVER in_order AS place
    FROM facts
    WINDOW in_order AS (
        PARTITION BY match_id ORDER BY occurred_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(if(event_type IN ('FULL_TIME', 'MATCH_ABANDONED'), 1, NULL)) OVER in_order = 0
), closed AS (
    SELECT match_id, last(event_id ORDER BY place) AS closed_by, max(occurred_at) AS closed_at,
           last(event_type ORDER BY place) AS closer,
           coalesce(list_reduce(list(goal_step ORDER BY place) FILTER (goal_step != 0 AND side = 'HOME'),
                                lambda score, step: greatest(score + step, 0), 0), 0) AS home,
           coalesce(list_reduce(list(goal_step ORDER BY place) FILTER (goal_step != 0 AND side = 'AWAY'),
                                lambda score, step: greatest(score + step, 0), 0), 0) AS away,
           count(*) FILTER (event_type IN ('YELLOW_CARD', 'RED_CARD')) AS cards
    FROM played
    GROUP BY match_id
    HAVING closer IN ('FULL_TIME', 'MATCH_ABANDONED')
), first_goals AS (
    SELECT match_id, true AS scored, first(texts['scorer.player_id'] ORDER BY place) AS scorer
    FROM played
    ANTI JOIN (SELECT match_id, texts['original_goal_event_id'] AS event_id FROM played WHERE goal_step = -1)
         USING (match_id, event_id)
    WHERE goal_step = 1
    GROUP BY match_id
), judged AS (
    SELECT *, selection IS NOT DISTINCT FROM CASE market
        WHEN 'MATCH_RESULT' THEN ['AWAY', 'DRAW', 'HOME'][sign(home - away) + 2]
        WHEN 'HANDICAP' THEN if(home + line > away, 'HOME', 'AWAY')
        WHEN 'OVER_UNDER' THEN if(home + away > line, 'OVER', 'UNDER')
        WHEN 'TOTAL_CARDS' THEN if(cards > line, 'OVER', 'UNDER')
        WHEN 'BOTH_TEAMS_SCORE' THEN if(home * away > 0, 'YES', 'NO')
        WHEN 'CORRECT_SCORE' THEN home || '-' || away
        ELSE if(scored, scorer, 'NONE') END AS wins
    FROM offers LEFT JOIN closed USING (match_id) LEFT JOIN first_goals USING (match_id)
)
SELECT match_id, market, line, selection, odds,
       CASE WHEN closer IS NULL THEN 'OPEN' WHEN closer = 'MATCH_ABANDONED' THEN 'VOID'
            WHEN wins OR selection = 'OTHER' AND NOT bool_or(wins) OVER (PARTITION BY match_id, market, line) THEN 'WON'
            ELSE 'LOST' END AS result,
       closed_by, closed_at, home AS home_score, away AS away_score, cards
FROM judged
