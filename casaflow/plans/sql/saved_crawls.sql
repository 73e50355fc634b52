SELECT 0 AS page, operation, crawl_date FROM json_pages
UNION SELECT 1, operation, crawl_date FROM card_pages
UNION SELECT 2, 'rent', crawl_date FROM api_searches
