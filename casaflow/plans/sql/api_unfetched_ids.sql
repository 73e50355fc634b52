-- uses: api_results, extract_api_postings
SELECT crawl_date, item_id, min(search_id) AS search_id, count(*) AS times_listed
FROM (SELECT crawl_date, search_id, unnest(ids) AS item_id FROM api_results)
ANTI JOIN extract_api_postings USING (crawl_date, item_id)
GROUP BY ALL
