-- The notifications that would be sent without a limit.
-- uses: audiences
SELECT *, row_number() OVER (PARTITION BY match_id, user_id ORDER BY sent_at, event_id)::INTEGER AS nth
FROM audiences
WHERE CASE coalesce(notification_level, 'ALL')
          WHEN 'ALL' THEN true
          WHEN 'GOALS_ONLY' THEN event_type IN ('GOAL_SCORED', 'GOAL_DISALLOWED')
          WHEN 'CRITICAL_ONLY' THEN priority = 'critical' END
