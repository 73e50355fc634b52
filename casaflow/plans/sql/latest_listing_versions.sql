WITH typed AS (
    SELECT listing_id,
        CASE WHEN regexp_full_match(created_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND created_on > '0001'
            THEN try_cast(created_on AS DATE) END AS created_on,
        if(isnan(price), NULL, price) AS price, currency
    FROM raw_listings
)
SELECT *, min(created_on) OVER ad AS first_created_on, count(*) OVER ad AS exported
FROM typed
WINDOW ad AS (PARTITION BY listing_id)
QUALIFY row_number() OVER (ad ORDER BY created_on DESC NULLS LAST, price NULLS LAST, currency NULLS LAST) = 1
