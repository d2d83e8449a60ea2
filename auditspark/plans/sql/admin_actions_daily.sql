-- Administrative audit actions per type and day over the 7 days before 2026-04-01.
WITH /*events*/ x AS (SELECT 1)
SELECT event_type, CAST(event_time AS DATE) AS day, count(*) AS actions FROM std
WHERE vendor = 'openai' AND regexp_matches(event_type, '(api_key|service_account|user|role|invite)\.')
  AND event_time BETWEEN TIMESTAMP '2026-03-25 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
GROUP BY 1, 2
