-- Periods whose largest dead-letter backlog is above zero.
SELECT deployment, vendor, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', sample_time)) AS period_start,
       max(depth) AS max_depth
FROM queue_depths WHERE depth IS NOT NULL GROUP BY 1, 2, 3 HAVING max(depth) > 0
