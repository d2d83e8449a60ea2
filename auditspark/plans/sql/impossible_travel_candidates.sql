-- Users with more than three distinct addresses within a trailing 24 hours, by brute force over event pairs.
WITH /*events*/ ev AS (
  SELECT lower(session_email) AS e, source_ip AS ip, event_time AS t FROM std
  WHERE event_time IS NOT NULL AND session_email IS NOT NULL AND source_ip IS NOT NULL
), pts AS (SELECT DISTINCT e, t FROM ev), c AS (
  SELECT p.e, p.t, count(DISTINCT v.ip) AS n FROM pts p JOIN ev v
    ON v.e = p.e AND v.t BETWEEN p.t - INTERVAL 24 HOUR AND p.t
  GROUP BY p.e, p.t
)
SELECT e AS user_email, min(t) AS first_flagged, max(n) AS max_distinct_ips FROM c WHERE n > 3 GROUP BY e
