-- uses: plan_api_offsets
WITH places AS (
    SELECT translate(trim(neighborhood, ' '), 'áéíóúüñÁÉÍÓÚÜÑ', 'aeiouunAEIOUUN') AS term FROM live_listings
    EXCEPT
    SELECT term FROM api_searches
), calls AS (
    SELECT term, result_offset
    FROM plan_api_offsets
    WHERE (term, crawl_date) IN (SELECT term, max(crawl_date) FROM api_searches GROUP BY ALL)
    UNION ALL
    SELECT term, unnest(generate_series(0, 1000, 50))::INT FROM places
)
SELECT 2 AS page, 'rent' AS operation, term, result_offset,
    format('https://portal-c.example/sites/MLA/search?category=MLA1473&q={}&offset={}', url_encode(term), result_offset)
        AS request_url
FROM calls
WHERE term != ''
UNION ALL
VALUES
    (0, 'sale', NULL, NULL, 'https://portal-a.example/casas-departamentos-ph-venta-capital-federal.html'),
    (0, 'rent', NULL, NULL, 'https://portal-a.example/casas-departamentos-ph-alquiler-capital-federal.html'),
    (1, 'sale', NULL, NULL, 'https://portal-b.example/departamento-y-casa-venta-localidad-capital-federal'),
    (1, 'rent', NULL, NULL, 'https://portal-b.example/departamento-y-casa-alquiler-localidad-capital-federal')
