-- The comparables of each of `homes`, counted and averaged per currency.
SELECT request_id, currency, count(*) AS comparables, round(sum(price) / count(*))::INT AS estimated_value
FROM homes
JOIN property_history ON operation_type = 'Venta' AND neighborhood = ubicacion
    AND coalesce(rooms = ambientes, true) AND coalesce(property_type = tipo, true)
    AND coalesce(surface_total::DOUBLE BETWEEN superficie::BIGINT - 10 AND superficie::BIGINT + 10, true)
GROUP BY ALL
