-- API keys acting after their own deletion, per platform.
WITH /*events*/ d AS (
  SELECT vendor, subject_api_key_id AS k, min(event_time) AS deleted_at FROM std
  WHERE subject_api_key_id IS NOT NULL AND event_time IS NOT NULL
    AND ((vendor = 'anthropic' AND event_type IN ('admin_api_key_deleted', 'scoped_api_key_deleted'))
         OR (vendor = 'openai' AND event_type = 'api_key.deleted'))
  GROUP BY 1, 2
)
SELECT s.vendor, d.k AS api_key_id, d.deleted_at, min(s.event_time) AS first_use_after,
       max(s.event_time) AS last_use_after, count(*) AS uses_after
FROM std s JOIN d ON s.vendor = d.vendor AND s.actor_api_key_id = d.k
WHERE s.event_time > d.deleted_at
GROUP BY 1, 2, 3
