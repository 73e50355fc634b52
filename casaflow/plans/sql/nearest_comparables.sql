-- uses: valuation_requests
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY abs(surface_total::DOUBLE - superficie), created_on DESC, price, currency, surface_total
    )::INT AS hit_no,
    created_on, surface_total, price, currency
FROM valuation_requests
JOIN property_history ON operation_type = 'Venta' AND neighborhood = ubicacion
    AND coalesce(rooms = ambientes, true) AND coalesce(property_type = tipo, true)
WHERE superficie IS NOT NULL AND isfinite(surface_total)
QUALIFY hit_no <= 5
