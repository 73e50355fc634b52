-- The updates that are text messages.
FROM (
    SELECT event_id, ts, try_cast(body AS JSON) AS payload,
        payload ->> '$.message.chat.id' AS chat_id, payload ->> '$.message.text' AS message_text
    FROM bot_messages
)
WHERE chat_id IS NOT NULL AND message_text IS NOT NULL
