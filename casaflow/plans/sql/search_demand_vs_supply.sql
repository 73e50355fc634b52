-- uses: batch_search_counts
SELECT operation, neighborhood, count(matches) AS searches, count(*) FILTER (matches = 0) AS empty_searches,
    count(DISTINCT url) AS listings, searches / nullif(listings, 0) AS searches_per_listing
FROM (
    SELECT wanted_operation AS operation, ubicacion AS neighborhood, matches
    FROM search_requests JOIN batch_search_counts USING (request_id)
    UNION ALL BY NAME
    SELECT operation, neighborhood, url FROM live_listings
)
WHERE operation IS NOT NULL AND neighborhood != ''
GROUP BY operation, neighborhood
