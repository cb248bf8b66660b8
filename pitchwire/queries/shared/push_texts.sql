-- Each event's title and body in the three template languages.
-- uses: facts
WITH named AS (
    SELECT event_id, event_type, data, players.name AS p, teams.name AS t, wholes['match_minute'] AS m,
           if(event_type = 'GOAL_SCORED', 'score_after', 'current_score') AS score,
           home_team_name || ' ' || wholes[score || '.home'] || '-' || wholes[score || '.away']
               || ' ' || away_team_name AS s
    FROM facts
    LEFT JOIN match_fixtures USING (match_id)
    LEFT JOIN players ON player_id = texts[if(event_type = 'GOAL_SCORED', 'scorer', 'player') || '.player_id']
    LEFT JOIN teams ON teams.team_id = texts[if(event_type = 'PENALTY_AWARDED', 'team_awarded', 'team') || '.team_id']
)
SELECT event_id, event_type, unnest(['en', 'fr', 'ar']) AS template_language,
       unnest(CASE event_type
           WHEN 'GOAL_SCORED' THEN [concat(' GOAL! ', t), concat(' BUUUUT ! ', t), concat(' هدف! ', t)]
           WHEN 'RED_CARD' THEN ['🟥 Red Card!', '🟥 Carton Rouge !', '🟥 بطاقة حمراء!']
           WHEN 'PENALTY_AWARDED' THEN ['⚠️ Penalty!', '⚠️ Pénalty !', '⚠️ ركلة جزاء!']
           WHEN 'FULL_TIME' THEN ['🏁 Full Time', '🏁 Fin du match', '🏁 نهاية المباراة']
           WHEN 'HALF_TIME' THEN ['⏸️ Half Time', '⏸️ Mi-temps', '⏸️ نهاية الشوط الأول']
           ELSE [event_type, event_type, event_type] END) AS title,
       unnest(CASE
           WHEN event_type = 'GOAL_SCORED' THEN [
               p || ' scores at ' || m || '''! ' || s,
               p || ' marque à la ' || m || ''' ! ' || s,
               p || ' يسجل في الدقيقة ' || m || '''! ' || s]
           WHEN event_type = 'RED_CARD' THEN [
               p || ' (' || t || ') sent off at ' || m || '''',
               p || ' (' || t || ') expulsé à la ' || m || '''',
               p || ' (' || t || ') طُرد في الدقيقة ' || m || '''']
           WHEN event_type = 'PENALTY_AWARDED' THEN [
               'Penalty awarded to ' || t || ' at ' || m || '''',
               'Pénalty accordé à ' || t || ' à la ' || m || '''',
               'ركلة جزاء لصالح ' || t || ' في الدقيقة ' || m || '''']
           WHEN event_type IN ('HALF_TIME', 'FULL_TIME') THEN [s, s, s]
           ELSE [data, data, data] END) AS body
FROM named
