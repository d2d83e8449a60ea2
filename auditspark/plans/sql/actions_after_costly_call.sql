-- Admin-style activity within five minutes after an agent call costing more than one dollar.
WITH /*events*/ calls AS (
  SELECT make_timestamp(Timestamp // 1000) AS call_time, lower(Attributes['user.email']) AS e,
         try_cast(Attributes['cost.usd'] AS DOUBLE) AS cost_usd
  FROM otel_records
  WHERE try_cast(Attributes['cost.usd'] AS DOUBLE) > 1.0 AND NOT isnan(try_cast(Attributes['cost.usd'] AS DOUBLE))
)
SELECT c.call_time, c.e AS user_email, c.cost_usd, s.id AS event_id, s.event_time, s.event_type
FROM calls c JOIN std s
  ON s.vendor = 'anthropic' AND regexp_matches(s.event_type, '(api_key|workspace|skill)_')
 AND lower(s.session_email) = c.e AND s.event_time > c.call_time AND s.event_time <= c.call_time + INTERVAL 5 MINUTE
