-- SSO and IP allowlist events of both platforms, newest first.
WITH /*events*/ x AS (SELECT 1)
SELECT vendor, id, event_time, event_type FROM std
WHERE regexp_matches(event_type, '(sso_|ip_allowlist)') ORDER BY event_time DESC NULLS LAST
