SELECT * REPLACE (
    CASE
        WHEN page != 1 THEN property_type
        WHEN upper(split_part(split_part(url, '/', 4), '-', 1)) = 'CASA' THEN 'CASA'
        WHEN upper(split_part(split_part(url, '/', 4), '-', 1)) = 'PH' THEN 'PH'
        ELSE 'DEPARTAMENTO'
    END AS property_type)
FROM live_listings
