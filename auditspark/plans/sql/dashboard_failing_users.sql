-- Users with more than five failed authentications in the 24 hours before 2026-04-01.
WITH /*events*/ x AS (SELECT 1)
SELECT session_email AS user_email, count(*) AS failure_count FROM std
WHERE event_time BETWEEN TIMESTAMP '2026-03-31 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
  AND ((vendor = 'anthropic' AND event_type IN ('sso_login_failed', 'magic_link_login_failed', 'social_login_failed'))
       OR (vendor = 'openai' AND event_type IN ('login.failed', 'logout.failed')))
GROUP BY 1 HAVING count(*) > 5
