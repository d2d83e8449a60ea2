-- Shared columns over activity, audit and chat message events.
WITH /*events*/ x AS (SELECT 1)
SELECT vendor, id, event_time, event_type, actor_type, user_id, user_email, source_ip, actor_api_key_id,
       subject_api_key_id, organization_id, project_id, CAST(NULL AS VARCHAR) AS role,
       CAST(NULL AS VARCHAR) AS content_text
FROM std
UNION ALL
SELECT 'anthropic_chats', id, event_time, 'claude_chat_message', NULL, chat_user.id, chat_user.email_address, NULL,
       NULL, NULL, organization_id, project_id, role, content_text
FROM chatmsg
