-- The present state of every API key on both platforms.
WITH both_tables AS (
  SELECT id, effective_at, type, actor, api_key_created, api_key_updated, api_key_deleted, fetched_at FROM audit_archive
  UNION ALL SELECT id, effective_at, type, actor, api_key_created, api_key_updated, api_key_deleted, fetched_at FROM audit_records
), aud AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn FROM both_tables WHERE id <> '') WHERE rn = 1
), act AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn FROM activity_records WHERE id <> '') WHERE rn = 1
), ev AS (
  SELECT 'anthropic' AS vendor, id, timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS t, type, actor.api_key_id AS acts,
         CASE WHEN type IN ('api_key_created', 'api_key_updated', 'admin_api_key_created', 'admin_api_key_updated',
                            'admin_api_key_deleted', 'platform_api_key_created', 'platform_api_key_updated',
                            'scoped_api_key_deleted', 'scoped_api_key_updated') THEN api_key_id END AS subject,
         CAST(NULL AS VARCHAR) AS owner, CAST(NULL AS VARCHAR[]) AS scopes
  FROM act
  UNION ALL
  SELECT 'openai', id, timezone('UTC', to_timestamp(effective_at)), type, actor.api_key.id,
         CASE type WHEN 'api_key.created' THEN api_key_created.id WHEN 'api_key.updated' THEN api_key_updated.id
                   WHEN 'api_key.deleted' THEN api_key_deleted.id END,
         lower(actor.api_key.user.email),
         CASE type WHEN 'api_key.created' THEN api_key_created.data.scopes
                   WHEN 'api_key.updated' THEN api_key_updated.changes_requested.scopes END
  FROM aud
), m AS (
  SELECT *, acts AS k, true AS uses FROM ev WHERE t IS NOT NULL AND acts IS NOT NULL
  UNION ALL SELECT *, subject, false FROM ev WHERE t IS NOT NULL AND subject IS NOT NULL
)
SELECT vendor, k, min(t) FILTER (NOT uses AND type LIKE '%created'), max(t) FILTER (NOT uses AND type LIKE '%deleted'),
       max(t) FILTER (uses), count(*) FILTER (uses),
       first(owner ORDER BY t DESC, id DESC) FILTER (uses AND owner IS NOT NULL),
       first(scopes ORDER BY t DESC, id DESC) FILTER (NOT uses AND scopes IS NOT NULL)
FROM m GROUP BY vendor, k
