-- uses: dollar_listings
SELECT (3 - grouping(neighborhood) - grouping(rooms))::INT AS depth, operation, neighborhood, rooms,
    count(*) AS listings, count(DISTINCT url) AS ads, count(usd) AS priced, avg(usd) AS mean_usd
FROM dollar_listings
GROUP BY operation, ROLLUP (neighborhood, rooms)
