-- Successful logins preceded by at least three failures of the same user within an hour.
WITH /*events*/ r AS (
  SELECT lower(session_email) AS user_email, vendor, id, event_time, event_type,
         CASE WHEN (vendor = 'anthropic' AND event_type IN ('sso_login_failed', 'magic_link_login_failed',
                                                            'social_login_failed'))
                OR (vendor = 'openai' AND event_type IN ('login.failed', 'logout.failed')) THEN 1 ELSE 0 END AS f
  FROM std
  WHERE event_time IS NOT NULL AND session_email IS NOT NULL
    AND ((vendor = 'anthropic' AND event_type IN ('sso_login_failed', 'magic_link_login_failed', 'social_login_failed',
                                                   'sso_login_succeeded', 'magic_link_login_succeeded',
                                                   'social_login_succeeded'))
         OR (vendor = 'openai' AND event_type IN ('login.failed', 'logout.failed', 'login.succeeded')))
), c AS (
  SELECT *, sum(f) OVER (PARTITION BY user_email ORDER BY event_time
                         RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS n
  FROM r
)
SELECT user_email, vendor, id AS event_id, event_time, event_type, CAST(n AS BIGINT) AS failures_before
FROM c WHERE f = 0 AND n >= 3
