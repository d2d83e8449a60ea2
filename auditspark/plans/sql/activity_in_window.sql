-- Activity rows created inside [2026-03-20 00:00, 06:00], copies kept.
SELECT id, timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS event_time, type, timezone('UTC', fetched_at) AS fetched_at
FROM activity_records
WHERE timezone('UTC', try_cast(created_at AS TIMESTAMPTZ))
      BETWEEN TIMESTAMP '2026-03-20 00:00:00' AND TIMESTAMP '2026-03-20 06:00:00'
ORDER BY event_time, id
