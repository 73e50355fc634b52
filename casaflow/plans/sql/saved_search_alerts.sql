-- uses: offers = new_ads, search_matches
SELECT request_id, crawl_date, count(*) AS new_ads, arg_min(url, (price = 0, price, url)) AS best_url,
    arg_min(price, (price = 0, price, url)) AS best_price
FROM search_matches
WHERE crawl_date > requested_at::DATE
GROUP BY ALL
