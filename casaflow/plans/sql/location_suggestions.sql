-- uses: places = live_listings, nearest_names
FROM nearest_names
