-- Hours of March 2026 with no successful audit-platform login.
WITH /*events*/ hours AS (
  SELECT unnest(range(TIMESTAMP '2026-03-01 00:00:00', TIMESTAMP '2026-04-01 00:00:00', INTERVAL 1 HOUR)) AS bin_start
), hit AS (
  SELECT DISTINCT date_trunc('hour', event_time) AS bin_start FROM std
  WHERE vendor = 'openai' AND event_type = 'login.succeeded' AND event_time IS NOT NULL
)
SELECT bin_start FROM hours WHERE bin_start NOT IN (SELECT bin_start FROM hit)
