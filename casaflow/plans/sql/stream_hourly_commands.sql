-- uses: parse_bot_commands
SELECT date_trunc('hour', ts) AS hour_start, coalesce(action, 'ignored') AS action, count(*) AS updates
FROM bot_messages LEFT JOIN parse_bot_commands USING (event_id)
GROUP BY ALL
