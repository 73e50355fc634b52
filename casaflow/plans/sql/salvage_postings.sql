-- uses: portal_ads
SELECT * EXCLUDE (codes, is_sound, in_good_fetch) FROM portal_ads WHERE is_sound AND NOT in_good_fetch
