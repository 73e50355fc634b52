-- uses: distinct_crawl_postings
WITH seen AS (
    FROM distinct_crawl_postings WHERE price > 0
), starts AS (
    FROM seen
    QUALIFY (price, currency) IS DISTINCT FROM
        lag((price, currency)) OVER (PARTITION BY page, operation, url ORDER BY crawl_date)
), spans AS (
    SELECT page, operation, url, crawl_date AS valid_from,
        lead(crawl_date) OVER (PARTITION BY page, operation, url ORDER BY crawl_date) AS valid_to, price, currency
    FROM starts
)
SELECT spans.*, count(*) AS sightings
FROM spans JOIN seen USING (page, operation, url)
WHERE crawl_date >= valid_from AND (valid_to IS NULL OR crawl_date < valid_to)
GROUP BY ALL
