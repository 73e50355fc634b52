-- uses: cross_portal_duplicates
WITH RECURSIVE links(operation, reached, onward) AS (
    SELECT operation, url_a, url_b FROM cross_portal_duplicates
    UNION ALL SELECT operation, url_b, url_a FROM cross_portal_duplicates
), reach AS (
    SELECT operation, url, url AS reached FROM live_listings
    UNION SELECT operation, url, onward FROM reach JOIN links USING (operation, reached)
)
SELECT operation, url, min(reached) AS cluster_url, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY ALL
