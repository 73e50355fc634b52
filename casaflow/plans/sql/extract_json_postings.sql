-- uses: json_ads
SELECT * EXCLUDE (codes, ad, is_sound) FROM json_ads QUALIFY bool_and(is_sound) OVER (PARTITION BY fetch_id)
