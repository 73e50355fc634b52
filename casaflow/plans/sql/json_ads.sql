-- Every element of every readable JSON page as a posting, judged on its own.
-- uses: json_arrays
WITH elements AS (
    SELECT fetch_id, generate_subscripts(elements, 1)::INT AS pos, crawl_date, operation, unnest(elements) AS ad
    FROM json_arrays
), picked AS (
    SELECT *,
        [entry FOR entry IN json_extract(ad, '$.priceOperationTypes[*]')
            IF operation = if(lower(entry ->> '$.operationType.name') IN ('venta', 'sale'), 'sale', 'rent')
        ][-1] AS offer,
        coalesce(json_keys(ad, '$.mainFeatures'), []) AS codes,
        [try_cast(concat('0', regexp_replace(feature ->> 'value', '[^0-9]', '', 'g')) AS INT)
            FOR feature IN json_extract(ad, '$.mainFeatures.*')] AS numbers
    FROM elements
)
SELECT fetch_id, pos, crawl_date, operation,
    'https://portal-a.example' || (ad ->> 'url') AS url,
    CASE upper(ad ->> '$.realEstateType.name') WHEN 'CASA' THEN 'CASA' WHEN 'PH' THEN 'PH' ELSE 'DEPARTAMENTO' END
        AS property_type,
    try_cast(trunc(coalesce((offer ->> '$.prices[0].amount')::DOUBLE, 0)) AS INT) AS price,
    if(upper(offer ->> '$.prices[0].currency') IN ('USD', 'U$S', 'DOLARES', 'DÓLARES'), 'USD', 'ARS') AS currency,
    try_cast(trunc(coalesce((ad ->> '$.expenses.amount')::DOUBLE, 0)) AS INT) AS expenses,
    coalesce(numbers[list_position(codes, 'CFT100')], 0) AS total_surf,
    coalesce(numbers[list_position(codes, 'CFT101')], 0) AS covered_surf,
    coalesce(numbers[list_position(codes, 'CFT1')], 0) AS rooms,
    coalesce(numbers[list_position(codes, 'CFT2')], 0) AS bedrooms,
    coalesce(numbers[list_position(codes, 'CFT3')], 0) AS bathrooms,
    coalesce(ad ->> '$.postingLocation.address.name', '') AS address,
    coalesce(if((ad ->> '$.postingLocation.location.label') = 'BARRIO',
        ad ->> '$.postingLocation.location.name', ad ->> '$.postingLocation.location.parent.name'), '') AS neighborhood,
    coalesce(numbers[list_position(codes, 'CFT7')], 0) AS garage,
    codes, ad,
    coalesce(list_count(numbers) = len(numbers) AND price IS NOT NULL AND expenses IS NOT NULL AND list_count(
        ad ->> ['$.url', '$.priceOperationTypes', '$.realEstateType.name', '$.postingLocation.location.label']) = 4,
        false) AS is_sound
FROM picked
