-- Files touched in the 24 hours before 2026-04-01, by user and path.
SELECT Attributes['user.email'] AS user_email, Attributes['file.path'] AS file_path, count(*) AS accesses
FROM otel_records
WHERE Attributes['event.name'] = 'file_access'
  AND make_timestamp(Timestamp // 1000) BETWEEN TIMESTAMP '2026-03-31 00:00:00' AND TIMESTAMP '2026-04-01 00:00:00'
GROUP BY 1, 2
