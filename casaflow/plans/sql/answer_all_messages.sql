-- uses: answer_search_messages, answer_valuation_messages
SELECT event_id, chat_id, action,
    CASE WHEN action IS NULL THEN 'ignored' WHEN action IN ('search', 'valuation') AND reply IS NULL THEN 'bad_args'
        ELSE 'answered' END AS outcome,
    reply
FROM bot_messages
LEFT JOIN parse_bot_commands USING (event_id)
LEFT JOIN (
    SELECT event_id, reply FROM answer_search_messages UNION ALL SELECT event_id, reply FROM answer_valuation_messages
) USING (event_id)
