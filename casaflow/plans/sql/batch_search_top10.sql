-- uses: offers = live_listings, search_matches
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY price, url, neighborhood, rooms, currency, property_type)::INT
        AS hit_no,
    neighborhood, rooms, price, currency, property_type, url
FROM search_matches
QUALIFY hit_no <= 10
