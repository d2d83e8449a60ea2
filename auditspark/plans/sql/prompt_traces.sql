-- Agent telemetry per prompt.
WITH t AS (
  SELECT make_timestamp(Timestamp // 1000) AS ts, Attributes['event.name'] AS name, Attributes['prompt.id'] AS prompt,
         lower(Attributes['user.email']) AS email, Attributes['tool.name'] AS tool, Attributes['tool.outcome'] AS outcome,
         Attributes['file.path'] AS path, try_cast(Attributes['cost.usd'] AS DOUBLE) AS cost
  FROM otel_records
)
SELECT prompt, min(ts), max(ts), coalesce(list(DISTINCT email ORDER BY email) FILTER (WHERE email IS NOT NULL), []),
       count(*) FILTER (WHERE name = 'tool_call'), count(*) FILTER (WHERE name = 'tool_call' AND outcome = 'denied'),
       coalesce(list(DISTINCT tool ORDER BY tool) FILTER (WHERE name = 'tool_call' AND tool IS NOT NULL), []),
       coalesce(list(DISTINCT path ORDER BY path) FILTER (WHERE name = 'file_access' AND path IS NOT NULL), []),
       count(*) FILTER (WHERE name = 'api_request'), coalesce(sum(cost) FILTER (WHERE name = 'api_request'), 0)
FROM t WHERE prompt IS NOT NULL GROUP BY prompt
