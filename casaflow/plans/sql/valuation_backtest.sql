WITH sales AS (
    SELECT *, row_number() OVER () AS ad FROM property_history WHERE operation_type = 'Venta'
), errors AS (
    SELECT target.neighborhood, target.currency, target.price,
        abs(round(sum(past.price) / count(past.price)) - target.price) AS miss
    FROM sales target
    LEFT JOIN sales past ON past.neighborhood = target.neighborhood AND past.currency = target.currency
        AND past.rooms = target.rooms AND past.property_type = target.property_type
        AND past.created_on < date_trunc('month', target.created_on)
        AND past.surface_total BETWEEN floor(target.surface_total) - 10 AND floor(target.surface_total) + 10
    WHERE target.price > 0 AND target.surface_total BETWEEN 10 AND 2000
    GROUP BY target.ad, target.neighborhood, target.currency, target.price
)
SELECT neighborhood, currency, count(*) AS targets, count(miss) AS valued,
    count(*) FILTER (5 * miss <= price) AS within_fifth, median(miss / price) AS median_error
FROM errors
GROUP BY ALL
