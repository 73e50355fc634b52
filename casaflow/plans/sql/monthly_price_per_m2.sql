WITH months AS (
    SELECT neighborhood, date_trunc('month', created_on)::DATE AS month_start, count(*) AS listings,
        median(price / surface_total::DOUBLE) AS median_per_m2
    FROM property_history
    WHERE operation_type = 'Venta' AND currency = 'USD' AND price > 0 AND surface_total BETWEEN 10 AND 2000
    GROUP BY ALL
)
SELECT this.*, this.median_per_m2 / month_ago.median_per_m2 AS month_ratio,
    this.median_per_m2 / year_ago.median_per_m2 AS year_ratio
FROM months this
LEFT JOIN months month_ago
    ON month_ago.neighborhood = this.neighborhood AND month_ago.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months year_ago
    ON year_ago.neighborhood = this.neighborhood AND year_ago.month_start = this.month_start - INTERVAL 12 MONTH
