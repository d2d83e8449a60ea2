-- The 10 newest audit events.
WITH /*events*/ x AS (SELECT 1)
SELECT vendor, id, event_time, event_type FROM std
WHERE vendor = 'openai' AND event_time IS NOT NULL ORDER BY event_time DESC, id DESC LIMIT 10
