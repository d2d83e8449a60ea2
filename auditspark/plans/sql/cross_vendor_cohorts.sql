-- Lower-cased emails of the 7 days before 2026-04-01 by platform cohort.
WITH act AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn
                 FROM activity_records WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
), aud AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn
                 FROM audit_records WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
), a AS (
  SELECT DISTINCT lower(actor.email_address) AS e FROM act
  WHERE timezone('UTC', try_cast(created_at AS TIMESTAMPTZ))
        BETWEEN TIMESTAMP '2026-03-25 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
    AND actor.email_address IS NOT NULL
), o AS (
  SELECT DISTINCT e FROM (
    SELECT lower(actor.session.user.email) AS e, effective_at FROM aud
    UNION ALL
    SELECT lower(actor.api_key.user.email), effective_at FROM aud)
  WHERE e IS NOT NULL AND timezone('UTC', to_timestamp(effective_at))
        BETWEEN TIMESTAMP '2026-03-25 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
)
SELECT CASE WHEN a.e IS NOT NULL AND o.e IS NOT NULL THEN 'both'
            WHEN a.e IS NOT NULL THEN 'anthropic_only' ELSE 'openai_only' END AS cohort,
       coalesce(a.e, o.e) AS user_email
FROM a FULL OUTER JOIN o ON a.e = o.e
ORDER BY cohort, user_email
