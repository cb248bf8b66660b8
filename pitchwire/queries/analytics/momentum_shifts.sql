-- uses: facts
WITH attacks AS (
    SELECT match_id, time_bucket(INTERVAL 5 MINUTE, occurred_at) AS window_start,
           if(event_type IN ('GOAL_SCORED', 'PENALTY_AWARDED', 'PENALTY_MISSED', 'CORNER_KICK', 'FREE_KICK'),
              coalesce(side, texts['team_awarded.side']), NULL) AS attacker
    FROM facts
), windows AS (
    SELECT match_id, window_start, count(*) FILTER (attacker = 'HOME') AS home_attacks,
           count(*) FILTER (attacker = 'AWAY') AS away_attacks, home_attacks - away_attacks AS momentum
    FROM attacks
    GROUP BY match_id, window_start
)
SELECT this.*, this.momentum - earlier.momentum AS momentum_change,
       coalesce(this.momentum * earlier.momentum < 0, false) AS swing
FROM windows AS this
LEFT JOIN windows AS earlier
       ON earlier.match_id = this.match_id AND earlier.window_start = this.window_start - INTERVAL 5 MINUTE
