-- User chat messages containing a card-number-shaped sequence.
WITH /*events*/ x AS (SELECT 1)
SELECT id AS message_id, event_time, chat_user.email_address AS user_email, organization_id, content_text AS content
FROM chatmsg
WHERE role = 'user' AND regexp_matches(content_text, '\b\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}\b')
