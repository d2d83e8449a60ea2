-- Log files that ended in (2026-03-10, 2026-03-20] or have no end time; earliest listing per id.
WITH f AS (
  SELECT id, event_type, listed_at,
         CASE WHEN end_time IS NOT NULL THEN timezone('UTC', try_cast(end_time AS TIMESTAMPTZ))
              ELSE timezone('UTC', try_cast(last_end_time AS TIMESTAMPTZ)) END AS end_used
  FROM log_files WHERE id IS NOT NULL
)
SELECT id, event_type, end_used, timezone('UTC', listed_at) AS listed_at FROM f
WHERE end_used IS NULL OR (end_used > TIMESTAMP '2026-03-10 00:00:00' AND end_used <= TIMESTAMP '2026-03-20 00:00:00')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY listed_at) = 1
