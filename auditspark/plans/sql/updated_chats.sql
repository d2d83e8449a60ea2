-- Whole histories of chats listed as updated on 2026-03-25, from each chat's latest fetch.
WITH sel AS (
  SELECT DISTINCT id FROM chat_listing
  WHERE timezone('UTC', try_cast(updated_at AS TIMESTAMPTZ))
        BETWEEN TIMESTAMP '2026-03-25 00:00:00' AND TIMESTAMP '2026-03-26 00:00:00'
), latest AS (
  SELECT * FROM chat_details WHERE id IN (SELECT id FROM sel)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)
SELECT chat_id, m.id AS message_id, timezone('UTC', try_cast(m.created_at AS TIMESTAMPTZ)) AS created_at
FROM (SELECT id AS chat_id, unnest(chat_messages) AS m FROM latest)
