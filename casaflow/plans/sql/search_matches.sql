-- Every pair of a search and one of `offers` that it matches.
-- uses: search_requests
SELECT request_id, requested_at, offers.*
FROM search_requests
JOIN offers ON operation = wanted_operation AND coalesce(neighborhood = ubicacion, true)
    AND coalesce(rooms = ambientes, true) AND coalesce(price = precio, true)
    AND coalesce(currency = upper(moneda), true) AND coalesce(property_type = upper(tipo), true)
