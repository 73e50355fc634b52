-- uses: distinct_crawl_postings
SELECT page, operation, crawl_date, url,
    CASE WHEN price < 0 OR expenses < 0 THEN 'negative_amount'
        WHEN length(url) > 255 OR length(address) > 255 OR length(neighborhood) > 255 THEN 'text_too_long'
        ELSE 'stored' END AS verdict
FROM distinct_crawl_postings
