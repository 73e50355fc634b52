-- uses: json_ads
WITH good AS (
    SELECT ad FROM json_ads QUALIFY bool_and(is_sound) OVER (PARTITION BY fetch_id)
), raw_values(field_name, raw_value, fallback) AS (
    SELECT 'operation', unnest(ad ->> '$.priceOperationTypes[*].operationType.name'), 'rent' FROM good
    UNION ALL SELECT 'currency', unnest(ad ->> '$.priceOperationTypes[*].prices[*].currency'), 'ARS' FROM good
    UNION ALL SELECT 'property_type', ad ->> '$.realEstateType.name', 'DEPARTAMENTO' FROM good
), known(field, spellings, meaning) AS (
    VALUES ('operation', ['VENTA', 'SALE'], 'sale'), ('operation', ['ALQUILER', 'ALQUILER TEMPORAL', 'RENTA'], 'rent'),
        ('currency', ['USD', 'U$S', 'DOLARES', 'DÓLARES'], 'USD'), ('currency', ['ARS'], 'ARS'),
        ('property_type', ['DEPARTAMENTO'], 'DEPARTAMENTO'), ('property_type', ['CASA'], 'CASA'),
        ('property_type', ['PH'], 'PH')
)
SELECT field_name, raw_value, coalesce(meaning, fallback) AS mapped_to, meaning IS NULL AS by_default,
    count(*) AS occurrences
FROM raw_values LEFT JOIN known ON field = field_name AND list_contains(spellings, upper(raw_value))
WHERE raw_value IS NOT NULL
GROUP BY ALL
