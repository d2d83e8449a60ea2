-- Compliance posture changes, newest first.
WITH /*events*/ x AS (SELECT 1)
SELECT id, event_time, event_type, actor_type, session_email AS actor_email, actor_api_key_id FROM std
WHERE vendor = 'anthropic'
  AND event_type IN ('org_compliance_api_settings_updated', 'audit_log_export_started', 'audit_log_export_accessed')
ORDER BY event_time DESC NULLS LAST
