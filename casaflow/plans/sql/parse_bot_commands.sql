-- uses: chat_messages
WITH matched AS (
    SELECT *,
        regexp_extract(message_text, '^/(\w+)([[:space:]]+\w+=\w[\w[:space:],*+=]*)?$', ['name', 'rest']) AS typed,
        [split(rtrim(trim(piece, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '='), '=')
            FOR piece IN split(typed['rest'], ',')] AS pieces,
        [piece FOR piece IN pieces IF len(piece) = 2] AS pairs
    FROM chat_messages
)
SELECT event_id, chat_id, coalesce(nullif(typed.name, ''), 'default') AS command,
    CASE command WHEN 'buscar' THEN 'search' WHEN 'tasar' THEN 'valuation' WHEN 'ayuda' THEN 'help' ELSE 'greeting' END
        AS action,
    [pair[2] FOR pair IN pairs IF pair[1] = 'operacion'][-1] AS operacion,
    [pair[2] FOR pair IN pairs IF pair[1] = 'ubicacion'][-1] AS ubicacion,
    [pair[2] FOR pair IN pairs IF pair[1] = 'ambientes'][-1] AS ambientes,
    [pair[2] FOR pair IN pairs IF pair[1] = 'precio'][-1] AS precio,
    [pair[2] FOR pair IN pairs IF pair[1] = 'moneda'][-1] AS moneda,
    [pair[2] FOR pair IN pairs IF pair[1] = 'tipo'][-1] AS tipo,
    [pair[2] FOR pair IN pairs IF pair[1] = 'superficie'][-1] AS superficie,
    list_unique([pair[1] FOR pair IN pairs
        IF pair[1] NOT IN ('operacion', 'ubicacion', 'ambientes', 'precio', 'moneda', 'tipo', 'superficie')])::INT
        AS other_keys
FROM matched
