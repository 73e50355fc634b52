SELECT neighborhood, currency, rooms, property_type, superficie::INT AS superficie, count(*) AS comparables,
    round(sum(price) / count(*))::INT AS estimated_value
FROM property_history
JOIN (FROM generate_series(20, 300, 10) UNION ALL SELECT NULL) surfaces(superficie)
    ON coalesce(surface_total BETWEEN superficie - 10 AND superficie + 10, true)
WHERE operation_type = 'Venta'
GROUP BY neighborhood, currency, superficie, CUBE (rooms, property_type)
