-- The earliest prompt's telemetry paired with its user's chat activity events.
WITH /*events*/ p AS (
  SELECT Attributes['prompt.id'] AS prompt_id FROM otel_records
  WHERE Attributes['event.name'] = 'prompt' AND Attributes['prompt.id'] IS NOT NULL
  ORDER BY Timestamp, prompt_id LIMIT 1
), t AS (
  SELECT make_timestamp(Timestamp // 1000) AS telemetry_time, lower(Attributes['user.email']) AS e, Body AS body
  FROM otel_records WHERE Attributes['prompt.id'] = (SELECT prompt_id FROM p)
)
SELECT t.telemetry_time, t.e AS user_email, t.body, s.id AS event_id, s.event_time, s.claude_chat_id
FROM t JOIN std s ON s.vendor = 'anthropic' AND contains(s.event_type, 'claude_chat_') AND lower(s.session_email) = t.e
