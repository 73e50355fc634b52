WITH RECURSIVE clipping AS (
    SELECT neighborhood, count(*) AS listings, 0 AS rounds, list(ln(price / surface_total::DOUBLE)) AS remaining
    FROM property_history
    WHERE operation_type = 'Venta' AND currency = 'USD' AND price > 0 AND surface_total > 0 AND isfinite(surface_total)
    GROUP BY neighborhood
    UNION ALL
    SELECT neighborhood, listings, rounds + 1, [x FOR x IN remaining IF abs(x - mean) <= 3 * deviation + 1e-9] AS inside
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation FROM clipping)
    WHERE len(inside) < len(remaining)
)
SELECT neighborhood, listings, len(remaining) AS kept, rounds, exp(list_avg(remaining)) AS typical_per_m2
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY neighborhood)
