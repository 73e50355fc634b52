-- uses: dollar_listings
SELECT neighborhood, rooms,
    count(usd) FILTER (operation = 'rent') AS rent_ads, count(usd) FILTER (operation = 'sale') AS sale_ads,
    median(usd) FILTER (operation = 'rent') AS median_rent_usd,
    median(usd) FILTER (operation = 'sale') AS median_sale_usd,
    12 * median_rent_usd / median_sale_usd AS gross_yield
FROM dollar_listings
WHERE rooms > 0 AND neighborhood != ''
GROUP BY neighborhood, rooms
HAVING rent_ads > 0 AND sale_ads > 0
