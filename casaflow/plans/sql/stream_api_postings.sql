-- uses: extract_api_postings
SELECT fetch_id, pos, crawl_date, term, url, price, currency
FROM extract_api_postings JOIN api_arrays USING (fetch_id, crawl_date)
