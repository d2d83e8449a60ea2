-- Key and address pairs of the last day not seen in the 30 days before.
WITH /*events*/ r AS (
  SELECT actor_api_key_id AS k, source_ip AS ip, event_time AS t FROM std
  WHERE vendor = 'anthropic' AND event_type = 'compliance_api_accessed' AND actor_api_key_id IS NOT NULL
    AND source_ip IS NOT NULL
)
SELECT k AS api_key_id, ip AS source_ip, min(t) AS first_seen, count(*) AS events FROM r
WHERE t > TIMESTAMP '2026-03-31 00:00:00' AND t <= TIMESTAMP '2026-04-01 00:00:00'
  AND (k, ip) NOT IN (SELECT (k, ip) FROM r WHERE t > TIMESTAMP '2026-03-01 00:00:00' AND t <= TIMESTAMP '2026-03-31 00:00:00')
GROUP BY 1, 2
