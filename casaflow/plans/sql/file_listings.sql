-- uses: file_fields
WITH numbers AS (
    SELECT *, [regexp_extract(cell, '^(-?[0-9]+)([.][0-9]+)?$', 1) FOR cell IN texts] AS wholes,
        [try_cast(regexp_extract(cell, '^(-?[0-9]+([.][0-9]+)?|NaN)$') AS DOUBLE) FOR cell IN texts] AS parsed,
        [if(isinf(number), NULL, number) FOR number IN parsed] AS decimals
    FROM file_fields
    WHERE is_ready
)
SELECT url,
    try_cast(wholes[list_position(names, 'listing_id')] AS BIGINT) AS listing_id,
    texts[list_position(names, 'created_on')] AS created_on,
    texts[list_position(names, 'l2')] AS l2,
    texts[list_position(names, 'l3')] AS l3,
    try_cast(wholes[list_position(names, 'rooms')] AS INT) AS rooms,
    try_cast(wholes[list_position(names, 'bedrooms')] AS INT) AS bedrooms,
    try_cast(wholes[list_position(names, 'bathrooms')] AS INT) AS bathrooms,
    decimals[list_position(names, 'surface_total')] AS surface_total,
    decimals[list_position(names, 'surface_covered')] AS surface_covered,
    decimals[list_position(names, 'price')] AS price,
    texts[list_position(names, 'currency')] AS currency,
    texts[list_position(names, 'property_type')] AS property_type,
    texts[list_position(names, 'operation_type')] AS operation_type,
    texts[list_position(names, 'title')] AS title,
    texts[list_position(names, 'description')] AS description
FROM numbers
