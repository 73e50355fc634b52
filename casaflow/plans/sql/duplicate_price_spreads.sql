-- uses: duplicate_listing_clusters, dollar_listings
SELECT operation, cluster_url, count(DISTINCT url) AS priced_ads, arg_min(url, (usd, url)) AS cheapest_url,
    min(usd) AS lowest_usd, max(usd) AS highest_usd, highest_usd / lowest_usd AS price_ratio
FROM dollar_listings JOIN duplicate_listing_clusters USING (operation, url)
WHERE usd IS NOT NULL
GROUP BY operation, cluster_url
HAVING priced_ads > 1
