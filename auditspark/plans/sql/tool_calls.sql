-- Tool calls of the user with the most tool calls.
WITH calls AS (
  SELECT make_timestamp(Timestamp // 1000) AS event_time, Attributes['user.email'] AS e,
         Attributes['tool.name'] AS tool_name, Attributes['tool.parameters'] AS tool_parameters,
         Attributes['tool.outcome'] AS tool_outcome
  FROM otel_records WHERE Attributes['event.name'] = 'tool_call'
), top AS (
  SELECT e FROM calls WHERE e IS NOT NULL GROUP BY e ORDER BY count(*) DESC, e LIMIT 1
)
SELECT event_time, tool_name, tool_parameters, tool_outcome FROM calls WHERE e = (SELECT e FROM top)
