-- uses: distinct_crawl_postings
FROM live_listings ANTI JOIN distinct_crawl_postings USING (page, operation)
UNION ALL BY NAME
SELECT * EXCLUDE (occurrences)
FROM distinct_crawl_postings
QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY page, operation)
