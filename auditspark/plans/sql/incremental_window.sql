-- Rows inside each feed's fetch window at 2026-04-01 (activity watermark 2026-03-31 12:00, audit none).
WITH rows AS (
  SELECT 'anthropic' AS vendor, id, timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS event_time
  FROM activity_records WHERE id <> ''
  UNION ALL
  SELECT 'openai', id, timezone('UTC', to_timestamp(effective_at)) FROM audit_records WHERE id <> ''
)
SELECT vendor, id, event_time FROM rows
WHERE event_time <= TIMESTAMP '2026-04-01 00:00:00'
  AND event_time >= CASE vendor WHEN 'anthropic' THEN TIMESTAMP '2026-03-31 11:55:00'
                                ELSE TIMESTAMP '2026-03-31 23:00:00' END
