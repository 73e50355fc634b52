-- uses: distinct_crawl_postings
WITH seen AS (
    SELECT page, operation, url, min(crawl_date) AS first_seen, max(crawl_date) AS last_seen,
        count(*)::INT AS crawls_seen
    FROM distinct_crawl_postings
    GROUP BY ALL
), dated AS (
    SELECT seen.*, count(*) FILTER (crawl_date BETWEEN first_seen AND last_seen) AS crawls_between,
        min(crawl_date) FILTER (crawl_date > last_seen) AS gone_on
    FROM seen JOIN (SELECT DISTINCT page, operation, crawl_date FROM distinct_crawl_postings) USING (page, operation)
    GROUP BY ALL
)
SELECT * EXCLUDE (crawls_between, gone_on), (crawls_between - crawls_seen)::INT AS crawls_missed, gone_on,
    (coalesce(gone_on, last_seen) - first_seen)::INT AS days_listed
FROM dated
