-- Denied agent tool calls per day, user and tool.
SELECT CAST(make_timestamp(Timestamp // 1000) AS DATE) AS day, lower(Attributes['user.email']) AS user_email,
       Attributes['tool.name'] AS tool_name, count(*) AS denials
FROM otel_records
WHERE Attributes['event.name'] = 'tool_call' AND Attributes['tool.outcome'] = 'denied'
GROUP BY 1, 2, 3
