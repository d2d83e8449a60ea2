act AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at,
                                 try_cast(created_at AS TIMESTAMPTZ) NULLS FIRST, type NULLS FIRST) AS rn
    FROM activity_records WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
), aud AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, effective_at NULLS FIRST,
                                 type NULLS FIRST) AS rn
    FROM audit_records WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
), std AS (
  SELECT 'anthropic' AS vendor, id, timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS event_time,
         type AS event_type, actor.type AS actor_type, actor.user_id AS user_id, actor.email_address AS user_email,
         actor.ip_address AS source_ip, actor.api_key_id AS actor_api_key_id, api_key_id AS subject_api_key_id,
         organization_id, CAST(NULL AS VARCHAR) AS project_id, actor.email_address AS session_email,
         CAST(NULL AS VARCHAR) AS key_owner_email, claude_chat_id, timezone('UTC', fetched_at) AS ingest_time
  FROM act
  UNION ALL
  SELECT 'openai', id, timezone('UTC', to_timestamp(effective_at)), type,
         CASE WHEN actor.session IS NOT NULL THEN 'session' WHEN actor.api_key IS NOT NULL THEN 'api_key' END,
         coalesce(actor.session.user.id, actor.api_key.user.id),
         coalesce(actor.session.user.email, actor.api_key.user.email),
         actor.session.ip_address, actor.api_key.id,
         CASE type WHEN 'api_key.created' THEN api_key_created.id WHEN 'api_key.updated' THEN api_key_updated.id
                   WHEN 'api_key.deleted' THEN api_key_deleted.id END,
         NULL, project.id, actor.session.user.email, actor.api_key.user.email, NULL, timezone('UTC', fetched_at)
  FROM aud
), chatmsg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT d.id AS chat_id, timezone('UTC', d.fetched_at) AS ingest_time, d.user AS chat_user,
           d.organization_id, d.project_id, m.id AS id, m.role AS role, m.created_at AS created_at,
           timezone('UTC', try_cast(m.created_at AS TIMESTAMPTZ)) AS event_time,
           nullif(array_to_string(list_filter(list_transform(m.content, lambda x: x.text), lambda x: x IS NOT NULL), chr(10)), '')
             AS content_text,
           row_number() OVER (PARTITION BY m.id ORDER BY d.fetched_at) AS rn
    FROM (SELECT *, unnest(chat_messages) AS m FROM chat_details) d
    WHERE d.id IN (SELECT id FROM chat_listing) AND m.id IS NOT NULL AND m.id <> '') WHERE rn = 1
)
