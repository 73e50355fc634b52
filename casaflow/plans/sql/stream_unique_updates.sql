-- uses: chat_messages
SELECT DISTINCT try_cast(payload ->> 'update_id' AS BIGINT) AS update_id, chat_id, message_text
FROM chat_messages
WHERE json_type(payload, '$.update_id') IN ('BIGINT', 'UBIGINT') AND update_id IS NOT NULL
