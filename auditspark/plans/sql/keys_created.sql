-- API keys created in the 24 hours before 2026-04-01.
WITH /*events*/ x AS (SELECT 1)
SELECT event_time, vendor, id AS event_id, event_type, actor_type, user_email AS actor_email, actor_api_key_id,
       subject_api_key_id AS api_key_id
FROM std
WHERE event_type IN ('admin_api_key_created', 'platform_api_key_created', 'api_key.created')
  AND event_time BETWEEN TIMESTAMP '2026-03-31 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
ORDER BY event_time DESC
