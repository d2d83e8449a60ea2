-- API key lifecycle events of both platforms in the 30 days before 2026-04-01.
WITH act AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn
                 FROM activity_records WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
), aud AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn
                 FROM audit_records WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
), ev AS (
  SELECT 'anthropic' AS vendor, timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS event_time, id AS event_id,
         type AS event_type, actor.type AS actor_type, actor.email_address AS actor_email,
         actor.user_id AS actor_user_id, actor.api_key_id AS actor_api_key_id, api_key_id AS subject_api_key_id,
         organization_id
  FROM act WHERE type IN ('api_key_created', 'api_key_updated', 'admin_api_key_created', 'admin_api_key_updated',
                          'admin_api_key_deleted', 'platform_api_key_created', 'platform_api_key_updated',
                          'scoped_api_key_deleted', 'scoped_api_key_updated')
  UNION ALL
  SELECT 'openai', timezone('UTC', to_timestamp(effective_at)), id, type,
         CASE WHEN actor.session IS NOT NULL THEN 'session' WHEN actor.api_key IS NOT NULL THEN 'api_key' END,
         coalesce(actor.session.user.email, actor.api_key.user.email),
         coalesce(actor.session.user.id, actor.api_key.user.id),
         actor.api_key.id,
         CASE type WHEN 'api_key.created' THEN api_key_created.id WHEN 'api_key.updated' THEN api_key_updated.id
                   WHEN 'api_key.deleted' THEN api_key_deleted.id END,
         NULL
  FROM aud WHERE type IN ('api_key.created', 'api_key.updated', 'api_key.deleted')
)
SELECT * FROM ev
WHERE event_time BETWEEN TIMESTAMP '2026-03-02 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
ORDER BY event_time DESC
