-- Audit rows with effective_at in [1773964800, 1773986399], copies kept.
SELECT id, effective_at, timezone('UTC', to_timestamp(effective_at)) AS event_time, type,
       timezone('UTC', fetched_at) AS fetched_at
FROM audit_records WHERE effective_at BETWEEN 1773964800 AND 1773986399
ORDER BY event_time, id
