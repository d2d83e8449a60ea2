-- Compliance API requests on 2026-03-31.
WITH /*events*/ x AS (SELECT 1)
SELECT DATE '2026-03-31' AS day, count(*) AS request_count FROM std
WHERE vendor = 'anthropic' AND event_type = 'compliance_api_accessed' AND CAST(event_time AS DATE) = DATE '2026-03-31'
