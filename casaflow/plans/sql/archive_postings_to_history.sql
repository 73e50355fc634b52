-- uses: distinct_crawl_postings
SELECT page, operation, url, crawl_date AS created_on, neighborhood, rooms,
    if(bedrooms = 0, greatest(rooms - 1, 1), bedrooms) AS bedrooms, covered_surf::FLOAT AS surface_covered, bathrooms,
    total_surf::FLOAT AS surface_total, price, currency,
    CASE property_type WHEN 'DEPARTAMENTO' THEN 'Departamento' WHEN 'CASA' THEN 'Casa' ELSE 'PH' END AS property_type,
    if(operation = 'sale', 'Venta', 'Alquiler') AS operation_type
FROM distinct_crawl_postings
WHERE price > 0 AND rooms > 0 AND bathrooms > 0 AND total_surf > 0 AND covered_surf > 0 AND neighborhood != ''
QUALIFY row_number() OVER (PARTITION BY page, operation, url ORDER BY crawl_date) = 1
