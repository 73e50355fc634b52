-- uses: usable_quotes
SELECT history.*, rate, fetched_at::DATE AS rate_date,
    CASE currency WHEN 'USD' THEN price WHEN 'ARS' THEN price / rate END AS price_usd
FROM property_history history ASOF LEFT JOIN usable_quotes ON created_on + INTERVAL 1 DAY > fetched_at
