-- uses: current_tokens
SELECT token, user_id, platform, registered_at, last_invalid_at,
       last_invalid_at IS NOT NULL AND NOT coalesce(registered_at > last_invalid_at, false) AS removed
FROM current_tokens
LEFT JOIN (SELECT token, max(attempted_at) AS last_invalid_at
           FROM push_attempts WHERE outcome = 'INVALID_TOKEN' GROUP BY token) USING (token)
