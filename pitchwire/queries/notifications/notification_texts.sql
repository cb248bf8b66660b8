-- uses: push_texts
SELECT event_id, language, event_type, title, body
FROM (SELECT DISTINCT coalesce(language, 'fr') AS language FROM user_preferences)
JOIN push_texts ON template_language = if(language IN ('fr', 'ar'), language, 'en')
WHERE event_type IN ('GOAL_SCORED', 'RED_CARD', 'PENALTY_AWARDED', 'HALF_TIME', 'FULL_TIME')
