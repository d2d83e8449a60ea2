-- Watermarks after landing every event, from 2026-03-15, capped at 2026-04-01.
WITH /*events*/ x AS (SELECT 1)
SELECT vendor,
       CASE WHEN max(event_time) IS NULL THEN TIMESTAMP '2026-03-15 00:00:00'
            ELSE least(greatest(TIMESTAMP '2026-03-15 00:00:00', max(event_time)), TIMESTAMP '2026-04-01 00:00:00')
       END AS watermark,
       count(event_time) AS forwarded
FROM std GROUP BY vendor
