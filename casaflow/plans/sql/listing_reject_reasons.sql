-- uses: ads = raw_listings, checked_listings
SELECT listing_id, reason FROM checked_listings WHERE reason IS NOT NULL
