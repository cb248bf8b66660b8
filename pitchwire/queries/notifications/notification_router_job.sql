-- uses: candidates
SELECT event_id, user_id, match_id, event_type, priority, segments, coalesce(language, 'fr') AS language, nth
FROM candidates
WHERE nth <= 10
