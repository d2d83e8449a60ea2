-- The poller key's compliance API requests per 5-minute bin.
WITH /*events*/ x AS (SELECT 1)
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS bin_start, count(*) AS request_count FROM std
WHERE vendor = 'anthropic' AND event_type = 'compliance_api_accessed' AND event_time IS NOT NULL
  AND actor_api_key_id = 'apikey_01HVR3K8Z2QF7N4MWD9XBTC5PA'
GROUP BY 1
