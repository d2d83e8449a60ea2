-- More than 5 failed logins per 5-minute bin and email over the 31 days before 2026-04-01.
WITH /*events*/ x AS (SELECT 1)
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS bin_start, session_email AS user_email, count(*) AS failures
FROM std
WHERE event_type IN ('sso_login_failed', 'magic_link_login_failed', 'login.failed')
  AND event_time BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
GROUP BY 1, 2 HAVING count(*) > 5
