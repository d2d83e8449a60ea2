-- Location of each event's IPv4 source address.
WITH /*events*/ ev AS (
  SELECT vendor, id, source_ip,
         CASE WHEN regexp_matches(source_ip, '^\d+\.\d+\.\d+\.\d+$') THEN
           CAST(split_part(source_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(source_ip, '.', 2) AS BIGINT) * 65536
           + CAST(split_part(source_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(source_ip, '.', 4) AS BIGINT) END AS ip
  FROM std WHERE source_ip IS NOT NULL
)
SELECT e.vendor, e.id, e.source_ip, r.country_code, r.region, r.city, r.network
FROM ev e LEFT JOIN ip_ranges r ON e.ip BETWEEN r.range_start AND r.range_end
