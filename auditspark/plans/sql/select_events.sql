-- Events of both feeds in the 7 days before 2026-04-01 whose type matches (sso_|ip_allowlist).
WITH /*events*/ x AS (SELECT 1)
SELECT vendor, id, event_time, event_type FROM std
WHERE event_time BETWEEN TIMESTAMP '2026-03-25 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
  AND regexp_matches(event_type, '(sso_|ip_allowlist)')
