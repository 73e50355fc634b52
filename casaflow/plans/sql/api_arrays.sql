-- Each item response with its search's crawl and its elements; those are null if it is unreadable.
SELECT fetch_id, crawl_date, 'rent' AS operation, term, items.body,
    CASE WHEN json_type(try_cast(items.body AS JSON)) = 'ARRAY' THEN items.body::JSON::JSON[] END AS elements
FROM api_items items LEFT JOIN api_searches USING (search_id)
