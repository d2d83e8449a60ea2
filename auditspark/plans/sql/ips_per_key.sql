-- Distinct addresses and requests per key on compliance API access.
WITH /*events*/ x AS (SELECT 1)
SELECT actor_api_key_id AS api_key_id, count(DISTINCT source_ip) AS distinct_ips, count(*) AS requests FROM std
WHERE vendor = 'anthropic' AND event_type = 'compliance_api_accessed' AND actor_api_key_id IS NOT NULL
GROUP BY 1
