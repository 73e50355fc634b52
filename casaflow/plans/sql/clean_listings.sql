-- uses: ads = raw_listings, checked_listings
SELECT created_on, neighborhood, rooms, bedrooms, surface_covered, bathrooms, surface_total, price, currency,
    property_type, operation_type
FROM checked_listings
WHERE reason IS NULL
