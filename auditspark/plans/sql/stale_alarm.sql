-- Periods ending six consecutive 5-minute periods without a run, March 2026.
WITH feeds AS (SELECT DISTINCT deployment, vendor FROM feed_runs),
periods AS (
  SELECT unnest(range(0, 8928)) AS k
), busy AS (
  SELECT DISTINCT deployment, vendor,
         CAST(floor((epoch(run_time) - epoch(TIMESTAMPTZ '2026-03-01 00:00:00+00')) / 300) AS BIGINT) AS k
  FROM feed_runs
), grid AS (
  SELECT f.deployment, f.vendor, p.k,
         CASE WHEN b.k IS NULL THEN 0 ELSE 1 END AS has_run
  FROM feeds f CROSS JOIN periods p
  LEFT JOIN busy b ON b.deployment = f.deployment AND b.vendor = f.vendor AND b.k = p.k
), w AS (
  SELECT *, sum(has_run) OVER (PARTITION BY deployment, vendor ORDER BY k ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS runs
  FROM grid
)
SELECT deployment, vendor, TIMESTAMP '2026-03-01 00:00:00' + k * INTERVAL 5 MINUTE AS period_start
FROM w WHERE k >= 5 AND runs = 0
