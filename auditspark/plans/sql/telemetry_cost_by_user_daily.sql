-- Agent API calls and cost per day and lower-cased email.
SELECT CAST(make_timestamp(Timestamp // 1000) AS DATE) AS day, lower(Attributes['user.email']) AS user_email,
       count(*) AS calls, sum(try_cast(Attributes['cost.usd'] AS DECIMAL(38, 12)))::DOUBLE AS cost_usd
FROM otel_records
WHERE Attributes['event.name'] = 'api_request' AND try_cast(Attributes['cost.usd'] AS DECIMAL(38, 12)) IS NOT NULL
GROUP BY 1, 2
