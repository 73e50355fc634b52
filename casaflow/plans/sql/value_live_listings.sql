SELECT page, url, price, currency, comparables, estimated_value,
    if(estimated_value > 0, price / estimated_value, NULL) AS price_ratio
FROM live_listings live, LATERAL (
    SELECT count(*) AS comparables, round(sum(past.price) / count(*))::INT AS estimated_value
    FROM property_history past
    WHERE operation_type = 'Venta' AND past.neighborhood = live.neighborhood AND past.currency = live.currency
        AND past.rooms = live.rooms
        AND surface_total::DOUBLE BETWEEN total_surf::BIGINT - 10 AND total_surf::BIGINT + 10
)
WHERE operation = 'sale' AND price > 0 AND rooms > 0 AND total_surf > 0
