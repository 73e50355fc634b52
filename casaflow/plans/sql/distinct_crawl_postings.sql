-- uses: portal_ads
SELECT page, operation, crawl_date, url, property_type, price, currency, expenses, total_surf, covered_surf, rooms,
    bedrooms, bathrooms, address, neighborhood, garage, count(*) OVER ad AS occurrences
FROM portal_ads
WHERE in_good_fetch
WINDOW ad AS (PARTITION BY page, operation, crawl_date, url)
QUALIFY row_number() OVER (ad ORDER BY fetch_id, pos) = 1
