-- Telemetry bodies containing AKIA or ghp_.
SELECT make_timestamp(Timestamp // 1000) AS event_time, Attributes['user.email'] AS user_email, Body AS body
FROM otel_records WHERE contains(Body, 'AKIA') OR contains(Body, 'ghp_')
