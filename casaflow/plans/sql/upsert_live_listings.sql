-- uses: distinct_crawl_postings
FROM live_listings ANTI JOIN distinct_crawl_postings USING (page, operation, url)
UNION ALL BY NAME
SELECT * EXCLUDE (occurrences, crawl_date), crawl_date AS last_seen
FROM distinct_crawl_postings
QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY page, operation, url)
