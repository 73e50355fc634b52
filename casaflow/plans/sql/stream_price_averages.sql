SELECT neighborhood, rooms, property_type, currency, count(*) AS comparables, sum(price)::BIGINT AS price_sum,
    round(sum(price) / count(*))::INT AS estimated_value, max(created_on) AS newest
FROM property_history
WHERE operation_type = 'Venta'
GROUP BY ALL
