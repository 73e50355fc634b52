-- Each of `ads` filled and typed, with the first cleaning rule that it breaks.
-- uses: listing_guesses
WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(created_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND created_on > '0001'
            THEN try_cast(created_on AS DATE) END AS created_on,
        coalesce(rooms, plain_rooms[1], plain_rooms[2]) AS rooms,
        coalesce(bathrooms, plain_bathrooms[1], plain_bathrooms[2]) AS bathrooms,
        coalesce(surface_total, plain_surface[1], plain_surface[2])::FLOAT AS surface_total,
        surface_covered::FLOAT AS surface_covered,
        try_cast(trunc(price) AS INT) AS price)
    FROM listing_guesses
)
SELECT * REPLACE (coalesce(bedrooms, greatest(rooms, 2) - 1) AS bedrooms), l3 AS neighborhood,
    CASE
        WHEN l2 IS DISTINCT FROM 'Capital Federal' THEN 'region'
        WHEN coalesce(currency, '') NOT IN ('USD', 'ARS') THEN 'currency'
        WHEN price IS NULL THEN 'price'
        WHEN coalesce(property_type, '') NOT IN ('Departamento', 'PH', 'Casa') THEN 'property_type'
        WHEN created_on IS NULL THEN 'created_on'
        WHEN l3 IS NULL THEN 'neighborhood'
        WHEN rooms IS NULL THEN 'rooms'
        WHEN coalesce(isnan(surface_covered), true) THEN 'surface_covered'
        WHEN bathrooms IS NULL THEN 'bathrooms'
        WHEN coalesce(isnan(surface_total), true) THEN 'surface_total'
        WHEN operation_type IS NULL THEN 'operation_type'
    END AS reason
FROM typed
