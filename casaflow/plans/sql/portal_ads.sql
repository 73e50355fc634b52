-- The postings of all portals, each judged on its own and with its whole fetch.
-- uses: json_ads, card_ads, api_ads
SELECT *, bool_and(is_sound) OVER (PARTITION BY page, fetch_id) AS in_good_fetch
FROM (
    SELECT 0 AS page, * EXCLUDE (ad) FROM json_ads
    UNION ALL SELECT 1, * FROM card_ads
    UNION ALL SELECT 2, * EXCLUDE (item_id) FROM api_ads WHERE crawl_date IS NOT NULL
)
