-- One row per message of every chat fetch.
SELECT id AS chat_id, timezone('UTC', fetched_at) AS fetched_at, CAST(pos - 1 AS INTEGER) AS position,
       m.id AS message_id, m.role, m.created_at,
       nullif(array_to_string(list_filter(list_transform(m.content, lambda x: x.text), lambda x: x IS NOT NULL),
                              chr(10)), '') AS text,
       false AS chat_has_message_list
FROM (SELECT *, unnest(chat_messages) AS m, unnest(range(1, len(chat_messages) + 1)) AS pos FROM chat_details)
