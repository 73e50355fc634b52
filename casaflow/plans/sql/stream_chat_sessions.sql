-- uses: parse_bot_commands
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY chat_id ORDER BY ts) + INTERVAL 30 MINUTE AS after_gap
    FROM bot_messages JOIN parse_bot_commands USING (event_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY chat_id ORDER BY ts) AS session_no FROM marked
)
SELECT chat_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS messages,
    count(*) FILTER (action = 'search') AS searches, count(*) FILTER (action = 'valuation') AS valuations
FROM numbered
GROUP BY chat_id, session_no
