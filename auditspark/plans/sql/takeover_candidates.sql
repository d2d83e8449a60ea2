-- Users reaching five failed authentications within one hour.
WITH /*events*/ f AS (
  SELECT lower(session_email) AS e, event_time AS t FROM std
  WHERE event_time IS NOT NULL AND session_email IS NOT NULL
    AND ((vendor = 'anthropic' AND event_type IN ('sso_login_failed', 'magic_link_login_failed', 'social_login_failed'))
         OR (vendor = 'openai' AND event_type IN ('login.failed', 'logout.failed')))
), c AS (
  SELECT e, t, count(*) OVER (PARTITION BY e ORDER BY t RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS n
  FROM f
)
SELECT e AS user_email, min(t) AS first_flagged, max(n) AS max_failures FROM c WHERE n >= 5 GROUP BY e
