-- uses: parse_bot_commands
WITH searches AS (
    SELECT *, MAP {'venta': 'sale', 'alquiler': 'rent'}[lower(operacion)] AS wanted_operation,
        try_cast(regexp_extract(ambientes, '^[0-9]+$') AS INT) AS wanted_rooms,
        try_cast(regexp_extract(precio, '^[0-9]+$') AS INT) AS wanted_price
    FROM parse_bot_commands
    WHERE action = 'search' AND operacion IS NOT NULL
), matches AS (
    SELECT event_id, chat_id, price, url,
        format('- [{} en {} en {} de {} ambientes: {:,} {}]({})', upper(property_type[1]) || lower(property_type[2:]),
            lower(operacion), neighborhood, rooms, price, currency, url) AS line
    FROM searches
    LEFT JOIN live_listings ON operation = wanted_operation AND coalesce(neighborhood = ubicacion, true)
        AND coalesce(rooms = wanted_rooms, true) AND coalesce(price = wanted_price, true)
        AND coalesce(currency = upper(moneda), true) AND coalesce(property_type = upper(tipo), true)
    WHERE wanted_operation IS NULL
        OR (ambientes IS NULL) = (wanted_rooms IS NULL) AND (precio IS NULL) = (wanted_price IS NULL)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY price, url, line) <= 10
)
SELECT event_id, chat_id, count(line)::INT AS hits,
    coalesce('Resultados de la búsqueda:' || chr(10) || chr(10) || string_agg(line, chr(10) ORDER BY price, url, line),
        'No se encontraron propiedades con los parámetros especificados.') AS reply
FROM matches
GROUP BY event_id, chat_id
