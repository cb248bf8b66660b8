-- Each token's latest registration.
SELECT *
FROM device_tokens
QUALIFY row_number() OVER (PARTITION BY token ORDER BY registered_at DESC NULLS LAST, user_id DESC, platform DESC) = 1
