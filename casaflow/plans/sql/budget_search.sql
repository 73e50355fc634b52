-- uses: search_requests, latest_rate
WITH affordable AS (
    SELECT request_id, url, total_surf, if(currency = 'ARS', price, trunc(price * rate))::BIGINT AS price_ars
    FROM search_requests
    JOIN live_listings ON operation = wanted_operation AND coalesce(neighborhood = ubicacion, true)
        AND coalesce(rooms = ambientes, true) AND coalesce(property_type = upper(tipo), true)
    JOIN latest_rate ON rate IS NOT NULL
    WHERE precio IS NOT NULL AND price > 0 AND price_ars <= if(upper(moneda) = 'USD', trunc(precio * rate), precio)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY total_surf DESC, price_ars, url)::INT AS hit_no,
    url, total_surf, price_ars
FROM affordable
QUALIFY hit_no <= 10
