-- API-key events at which the owner's id or email differs from the last known one.
WITH both_tables AS (
  SELECT id, effective_at, actor, fetched_at FROM audit_archive
  UNION ALL SELECT id, effective_at, actor, fetched_at FROM audit_records
), ev AS (
  SELECT id, effective_at AS t, actor.api_key.id AS k, actor.api_key.user.id AS u, lower(actor.api_key.user.email) AS e FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn FROM both_tables WHERE id <> '') WHERE rn = 1
), known AS (
  SELECT *, last_value(u IGNORE NULLS) OVER before AS old_u, last_value(e IGNORE NULLS) OVER before AS old_e
  FROM ev WHERE t IS NOT NULL AND k IS NOT NULL
  WINDOW before AS (PARTITION BY k ORDER BY t, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT k, id, timezone('UTC', to_timestamp(t)), old_u, coalesce(u, old_u), old_e, coalesce(e, old_e)
FROM known WHERE u <> old_u OR e <> old_e
