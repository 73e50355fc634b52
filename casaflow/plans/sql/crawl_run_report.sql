-- uses: saved_crawls, failed_fetches, distinct_crawl_postings
WITH fetched AS (
    SELECT page, operation, crawl_date, count(*) AS fetches, count(reason) AS failed
    FROM (
        SELECT 0 AS page, operation, crawl_date, 'json_pages' AS source_table, fetch_id FROM json_pages
        UNION ALL SELECT 1, operation, crawl_date, 'card_pages', fetch_id FROM card_pages
        UNION ALL SELECT 2, operation, crawl_date, 'api_items', fetch_id FROM api_arrays
    ) LEFT JOIN failed_fetches USING (source_table, fetch_id)
    GROUP BY ALL
), found AS (
    SELECT page, operation, crawl_date, sum(occurrences)::BIGINT AS postings, count(*) AS listings
    FROM distinct_crawl_postings
    GROUP BY ALL
)
SELECT page, operation, crawl_date, coalesce(fetches, 0) AS fetches, coalesce(failed, 0) AS failed,
    coalesce(postings, 0) AS postings, coalesce(listings, 0) AS listings
FROM saved_crawls
LEFT JOIN fetched USING (page, operation, crawl_date)
LEFT JOIN found USING (page, operation, crawl_date)
