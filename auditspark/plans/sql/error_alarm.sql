-- Failed poller runs per feed and 5-minute period.
SELECT deployment, vendor, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', run_time)) AS period_start,
       count(*) AS errors
FROM feed_runs WHERE status <> 'ok' GROUP BY 1, 2, 3
