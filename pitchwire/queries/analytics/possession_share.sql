-- uses: facts
WITH named AS (
    SELECT *, coalesce(side, texts['team_awarded.side']) AS named_side,
           max(occurred_at) OVER (PARTITION BY match_id) AS last_event_at
    FROM facts
), spells AS (
    SELECT match_id, occurred_at AS since,
           coalesce(lead(occurred_at) OVER (PARTITION BY match_id ORDER BY occurred_at, event_id),
                    last_event_at) AS till,
           CASE WHEN event_type IN ('FREE_KICK', 'CORNER_KICK', 'PENALTY_AWARDED') THEN named_side
                WHEN event_type IN ('GOAL_SCORED', 'GOAL_DISALLOWED', 'PENALTY_MISSED', 'OFFSIDE', 'YELLOW_CARD',
                                    'RED_CARD')
                THEN CASE named_side WHEN 'HOME' THEN 'AWAY' WHEN 'AWAY' THEN 'HOME' END END AS holder
    FROM named
    WHERE event_type IN ('FREE_KICK', 'CORNER_KICK', 'PENALTY_AWARDED', 'GOAL_SCORED', 'GOAL_DISALLOWED',
                         'PENALTY_MISSED', 'OFFSIDE', 'YELLOW_CARD', 'RED_CARD', 'INJURY_STOPPAGE',
                         'VAR_REVIEW_STARTED', 'KICK_OFF', 'HALF_TIME', 'FULL_TIME', 'MATCH_ABANDONED')
), windows AS (
    SELECT match_id, unnest(generate_series(
        time_bucket(INTERVAL 5 MINUTE, min(occurred_at)), max(occurred_at), INTERVAL 5 MINUTE)) AS opens
    FROM facts
    GROUP BY match_id
), held AS (
    SELECT windows.match_id, opens, holder,
           epoch_us(least(till, opens + INTERVAL 5 MINUTE)) - epoch_us(greatest(since, opens)) AS micros
    FROM windows
    LEFT JOIN spells ON windows.match_id = spells.match_id AND since < opens + INTERVAL 5 MINUTE AND till > opens
), totals AS (
    SELECT match_id, if(grouping(opens) = 1, 'MATCH', 'WINDOW') AS scope, min(opens) AS window_start,
           sum(if(holder = 'HOME', micros, 0))::BIGINT AS home, sum(if(holder = 'AWAY', micros, 0))::BIGINT AS away
    FROM held
    GROUP BY GROUPING SETS ((match_id), (match_id, opens))
)
SELECT match_id, scope, window_start, home // 1000 AS home_ms, away // 1000 AS away_ms,
       home / nullif(home + away, 0) AS home_share, away / nullif(home + away, 0) AS away_share
FROM totals
