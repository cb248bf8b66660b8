-- uses: notification_router_job, current_tokens, push_texts
WITH devices AS (
    SELECT user_id, platform, list_sort(list(token)) AS tokens
    FROM current_tokens
    WHERE platform IN ('fcm', 'apns')
    GROUP BY ALL
)
SELECT event_id, user_id, platform, tokens, priority, template_language,
       CASE WHEN platform = 'fcm' THEN if(priority = 'normal', 'normal', 'high') END AS android_priority,
       CASE WHEN platform = 'fcm' THEN 300 END AS ttl_seconds,
       CASE WHEN platform = 'apns' THEN if(priority = 'critical', 'goal.caf', 'default') END AS sound, title, body
FROM (SELECT *, if(language IN ('fr', 'ar'), language, 'en') AS template_language FROM notification_router_job)
JOIN devices USING (user_id) JOIN push_texts USING (event_id, template_language)
