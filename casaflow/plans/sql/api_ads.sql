-- Every delivered item as a posting, judged on its own.
-- uses: api_arrays
WITH elements AS (
    SELECT fetch_id, generate_subscripts(elements, 1)::INT AS pos, crawl_date, operation, unnest(elements) AS element
    FROM api_arrays
), picked AS (
    SELECT *, element -> 'body' AS item, list_reverse(element -> '$.body.attributes[*]') AS entries,
        [(entry ->> 'id') FOR entry IN entries] AS codes,
        [try_cast(regexp_replace(entry ->> 'value_name', '[^0-9]', '', 'g') AS INT) FOR entry IN entries] AS numbers
    FROM elements
    WHERE (element ->> 'code') = '200'
)
SELECT fetch_id, pos, crawl_date, operation, item ->> 'id' AS item_id, item ->> 'permalink' AS url,
    'DEPARTAMENTO' AS property_type,
    try_cast(trunc((item ->> 'price')::DOUBLE) AS INT) AS price,
    if(upper(item ->> 'currency_id') IN ('USD', 'U$S', 'DOLARES', 'DÓLARES'), 'USD', 'ARS') AS currency,
    coalesce(numbers[list_position(codes, 'MAINTENANCE_FEE')], 0) AS expenses,
    coalesce(numbers[list_position(codes, 'TOTAL_AREA')], 0) AS total_surf,
    coalesce(numbers[list_position(codes, 'COVERED_AREA')], 0) AS covered_surf,
    coalesce(numbers[list_position(codes, 'ROOMS')], 0) AS rooms,
    coalesce(numbers[list_position(codes, 'BEDROOMS')], 0) AS bedrooms,
    coalesce(numbers[list_position(codes, 'FULL_BATHROOMS')], 0) AS bathrooms,
    coalesce(item ->> '$.location.address_line', '') AS address,
    coalesce(item ->> '$.location.neighborhood.name', '') AS neighborhood,
    coalesce(numbers[list_position(codes, 'PARKING_LOTS')], 0) AS garage,
    codes,
    price IS NOT NULL AND list_count(item ->> ['$.permalink', '$.currency_id', '$.attributes']) = 3 AS is_sound
FROM picked
