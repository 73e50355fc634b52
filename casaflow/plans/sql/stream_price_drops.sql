-- uses: extract_json_postings
WITH firsts AS (
    FROM extract_json_postings
    QUALIFY row_number() OVER (PARTITION BY operation, url, crawl_date ORDER BY fetch_id, pos) = 1
)
SELECT operation, url, crawl_date, lag(crawl_date) OVER ad AS previous_date, lag(price) OVER ad AS old_price,
    price AS new_price, currency
FROM firsts
WHERE price > 0
WINDOW ad AS (PARTITION BY operation, url ORDER BY crawl_date)
QUALIFY currency = lag(currency) OVER ad AND 100::BIGINT * new_price <= 95::BIGINT * old_price
