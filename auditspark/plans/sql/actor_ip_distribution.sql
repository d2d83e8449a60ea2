-- Users with more than one source address in the 7 days before 2026-04-01, top 100.
WITH act AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn
                 FROM activity_records WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
), aud AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn
                 FROM audit_records WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
), ev AS (
  SELECT actor.email_address AS e, actor.ip_address AS ip, timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS t
  FROM act
  UNION ALL
  SELECT actor.session.user.email, actor.session.ip_address, timezone('UTC', to_timestamp(effective_at)) FROM aud
)
SELECT e AS user_email, count(DISTINCT ip) AS distinct_ips, count(*) AS event_count, min(t) AS first_seen,
       max(t) AS last_seen, list_sort(list_distinct(list(ip))) AS source_ips
FROM ev
WHERE e IS NOT NULL AND ip IS NOT NULL
  AND t BETWEEN TIMESTAMP '2026-03-25 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
GROUP BY e
HAVING count(DISTINCT ip) > 1
ORDER BY distinct_ips DESC, event_count DESC, user_email
LIMIT 100
