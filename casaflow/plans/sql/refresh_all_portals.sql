-- uses: saved_crawls, distinct_crawl_postings
FROM live_listings ANTI JOIN saved_crawls USING (page, operation)
UNION ALL BY NAME
SELECT * EXCLUDE (crawl_date, occurrences)
FROM distinct_crawl_postings
WHERE (page, operation, crawl_date) IN (SELECT page, operation, max(crawl_date) FROM saved_crawls GROUP BY ALL)
