-- Compliance API requests per hour over the 7 days before 2026-04-01.
WITH act AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn
                 FROM activity_records WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
), ev AS (
  SELECT timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS t, actor.api_key_id AS k, actor.ip_address AS ip
  FROM act WHERE type = 'compliance_api_accessed'
)
SELECT date_trunc('hour', t) AS hour, count(*) AS request_count, count(DISTINCT k) AS distinct_keys,
       count(DISTINCT ip) AS distinct_ips, list_sort(list_distinct(list(k))) AS api_key_ids
FROM ev
WHERE t BETWEEN TIMESTAMP '2026-03-25 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
GROUP BY 1
ORDER BY hour DESC
