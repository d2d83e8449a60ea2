-- Ids first fetched on 2026-03-31, with their earliest fetch that day.
WITH rows AS (
  SELECT 'anthropic' AS vendor, id, timezone('UTC', fetched_at) AS f FROM activity_records WHERE id <> ''
  UNION ALL SELECT 'openai', id, timezone('UTC', fetched_at) FROM audit_records WHERE id <> ''
)
SELECT vendor, id, min(f) FILTER (WHERE f >= TIMESTAMP '2026-03-31 00:00:00') AS fetched_at
FROM rows GROUP BY vendor, id
HAVING count(*) FILTER (WHERE f < TIMESTAMP '2026-03-31 00:00:00') = 0
   AND count(*) FILTER (WHERE f >= TIMESTAMP '2026-03-31 00:00:00' AND f < TIMESTAMP '2026-04-01 00:00:00') > 0
