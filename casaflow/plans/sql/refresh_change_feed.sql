-- uses: refresh_all_portals
WITH earlier AS (
    SELECT page, operation, url, min({price: price, currency: currency}) AS was FROM live_listings GROUP BY ALL
), later AS (
    SELECT page, operation, url, min({price: price, currency: currency}) AS becomes
    FROM refresh_all_portals
    GROUP BY ALL
)
SELECT page, operation, url,
    CASE WHEN was IS NULL THEN 'added' WHEN becomes IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    was.price AS old_price, was.currency AS old_currency, becomes.price AS new_price, becomes.currency AS new_currency
FROM (FROM earlier FULL JOIN later USING (page, operation, url))
ANTI JOIN (FROM live_listings INTERSECT FROM refresh_all_portals) USING (page, operation, url)
