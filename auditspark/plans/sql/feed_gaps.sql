-- Stretches of at least six hours without events per feed, up to 2026-04-01.
WITH /*events*/ t AS (
  SELECT vendor, event_time AS a,
         coalesce(lead(event_time) OVER (PARTITION BY vendor ORDER BY event_time), TIMESTAMP '2026-04-01 00:00:00') AS b
  FROM (SELECT DISTINCT vendor, event_time FROM std
        WHERE event_time IS NOT NULL AND event_time <= TIMESTAMP '2026-04-01 00:00:00')
)
SELECT vendor, a AS gap_start, b AS gap_end, CAST(floor(epoch_us(b - a) / 1000000) AS BIGINT) AS gap_seconds
FROM t WHERE b - a >= INTERVAL 6 HOUR
