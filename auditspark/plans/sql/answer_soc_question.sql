-- Events answering each preset security question.
WITH /*events*/ topics AS (
  SELECT * FROM (VALUES
    ('logins', 'sso_login_', true), ('logins', 'magic_link_login_', true), ('logins', 'login.succeeded', false),
    ('logins', 'login.failed', false), ('sso_scim', 'org_sso_', true), ('sso_scim', 'scim.', true),
    ('sso_scim', 'sso_user.', true), ('compliance_access', 'admin_api_key_', true),
    ('compliance_access', 'org_compliance_api_settings_updated', false),
    ('rate_limits', 'platform_workspace_rate_limit_updated', false), ('rate_limits', 'rate_limit.updated', false),
    ('file_downloads', 'platform_file_content_downloaded', false), ('api_keys', 'admin_api_key_created', false),
    ('api_keys', 'platform_api_key_created', false), ('api_keys', 'api_key.created', false)
  ) t(topic, preset, is_prefix)
)
SELECT DISTINCT t.topic, s.vendor, s.id, s.event_time, s.event_type
FROM std s JOIN topics t
  ON (t.is_prefix AND starts_with(s.event_type, t.preset)) OR (NOT t.is_prefix AND s.event_type = t.preset)
