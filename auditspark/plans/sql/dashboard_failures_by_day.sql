-- Failed authentications per day and type.
WITH /*events*/ x AS (SELECT 1)
SELECT CAST(event_time AS DATE) AS day, event_type, count(*) AS failures FROM std
WHERE event_time IS NOT NULL AND ((vendor = 'anthropic' AND event_type IN ('sso_login_failed', 'magic_link_login_failed',
      'social_login_failed')) OR (vendor = 'openai' AND event_type IN ('login.failed', 'logout.failed')))
GROUP BY 1, 2
