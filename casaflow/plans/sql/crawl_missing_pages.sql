-- uses: plan_json_pages, plan_card_pages, failed_fetches
WITH fetched AS (
    SELECT 0 AS page, 'json_pages' AS source_table, * FROM json_pages
    UNION ALL SELECT 1, 'card_pages', * FROM card_pages
), wanted AS (
    SELECT 0 AS page, * EXCLUDE (page_url) FROM plan_json_pages
    UNION SELECT 1, * EXCLUDE (page_url) FROM plan_card_pages
    UNION SELECT page, crawl_date, operation, base_url, 1 FROM fetched
)
SELECT page, crawl_date, operation, base_url, page_no, count(fetch_id) AS attempts
FROM wanted
LEFT JOIN fetched USING (page, crawl_date, operation, base_url, page_no)
LEFT JOIN failed_fetches USING (source_table, fetch_id)
GROUP BY ALL
HAVING count(reason) = count(fetch_id)
