-- Compliance API access from outside 198.18.7.0/24 and 10.0.0.0/8.
WITH /*events*/ x AS (SELECT 1)
SELECT id AS event_id, event_time, actor_api_key_id AS api_key_id, source_ip FROM std
WHERE vendor = 'anthropic' AND event_type = 'compliance_api_accessed' AND source_ip IS NOT NULL
  AND NOT coalesce(regexp_matches(source_ip, '^10\.(\d+)\.(\d+)\.(\d+)$')
                   OR regexp_matches(source_ip, '^198\.18\.7\.(\d+)$'), false)
