-- Failed-authentication groups of the 24 hours before 2026-04-01, top 200.
WITH act AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn
                 FROM activity_records WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
), aud AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn
                 FROM audit_records WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
), ev AS (
  SELECT 'anthropic' AS vendor, actor.email_address AS user_email, actor.ip_address AS source_ip, type AS event_type,
         timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS t
  FROM act WHERE type IN ('sso_login_failed', 'magic_link_login_failed', 'social_login_failed')
  UNION ALL
  SELECT 'openai', actor.session.user.email, actor.session.ip_address, type,
         timezone('UTC', to_timestamp(effective_at))
  FROM aud WHERE type IN ('login.failed', 'logout.failed')
)
SELECT vendor, user_email, source_ip, event_type, count(*) AS failure_count,
       count(DISTINCT source_ip) AS distinct_ips, min(t) AS first_seen, max(t) AS last_seen
FROM ev
WHERE t BETWEEN TIMESTAMP '2026-03-31 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
GROUP BY ALL
ORDER BY failure_count DESC, vendor NULLS FIRST, user_email NULLS FIRST, source_ip NULLS FIRST, event_type NULLS FIRST
LIMIT 200
