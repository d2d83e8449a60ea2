-- Chat users sending more than 100 messages in one hour.
WITH /*events*/ x AS (SELECT 1)
SELECT date_trunc('hour', event_time) AS hour, chat_user.id AS user_id, count(*) AS messages FROM chatmsg
WHERE role = 'user' AND event_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 100
ORDER BY messages DESC, hour, user_id
