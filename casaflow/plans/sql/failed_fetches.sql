-- uses: json_ads, card_ads, api_ads, api_results
FROM (
    SELECT 'json_pages' AS source_table, fetch_id,
        CASE WHEN html IS NULL THEN 'no_body' WHEN elements IS NULL THEN 'unreadable' END AS reason
    FROM json_arrays
    UNION SELECT 'json_pages', fetch_id, 'bad_posting' FROM json_ads WHERE NOT is_sound
    UNION SELECT 'card_pages', fetch_id, 'no_body' FROM card_pages WHERE html IS NULL
    UNION SELECT 'card_pages', fetch_id, 'bad_posting' FROM card_ads WHERE NOT is_sound
    UNION SELECT 'api_searches', search_id, if(body IS NULL, 'no_body', 'unreadable') FROM api_results WHERE ids IS NULL
    UNION SELECT 'api_items', fetch_id, if(body IS NULL, 'no_body', 'unreadable') FROM api_arrays WHERE elements IS NULL
    UNION SELECT 'api_items', fetch_id, 'bad_posting' FROM api_ads WHERE NOT is_sound
)
WHERE reason IS NOT NULL
