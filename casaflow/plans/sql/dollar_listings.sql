-- The live rows with their price in dollars, where that is known.
-- uses: latest_rate
SELECT *, CASE WHEN price <= 0 THEN NULL WHEN currency = 'ARS' THEN price / rate ELSE price END AS usd
FROM live_listings, latest_rate
