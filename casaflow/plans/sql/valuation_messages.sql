-- The well-formed valuation messages as typed requests.
-- uses: parse_bot_commands
SELECT event_id AS request_id, chat_id, ubicacion, try_cast(ambientes AS INT) AS ambientes, tipo,
    try_cast(superficie AS INT) AS superficie
FROM parse_bot_commands typed
WHERE action = 'valuation' AND ubicacion IS NOT NULL AND other_keys = 0
    AND operacion IS NULL AND precio IS NULL AND moneda IS NULL
    AND try_cast(regexp_extract(coalesce(typed.ambientes, '0'), '^[0-9]+$') AS INT) IS NOT NULL
    AND try_cast(regexp_extract(coalesce(typed.superficie, '0'), '^[0-9]+$') AS INT) IS NOT NULL
