-- uses: api_ads
SELECT * EXCLUDE (codes, is_sound)
FROM api_ads
WHERE crawl_date IS NOT NULL
QUALIFY bool_and(is_sound) OVER (PARTITION BY fetch_id)
