-- Each ad as its earliest crawl showed it.
-- uses: distinct_crawl_postings
FROM distinct_crawl_postings QUALIFY row_number() OVER (PARTITION BY page, operation, url ORDER BY crawl_date) = 1
