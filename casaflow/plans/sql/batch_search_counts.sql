-- uses: offers = live_listings, search_matches
SELECT request_id, coalesce(found, 0) AS matches,
    CASE WHEN operacion IS NULL THEN 'no_operation' WHEN wanted_operation IS NULL THEN 'unknown_operation'
        WHEN ubicacion IS NOT NULL AND ubicacion NOT IN (SELECT neighborhood FROM live_listings) THEN 'unknown_location'
        WHEN found IS NULL THEN 'no_match' ELSE 'found' END AS outcome
FROM search_requests
LEFT JOIN (SELECT request_id, count(*) AS found FROM search_matches GROUP BY ALL) USING (request_id)
