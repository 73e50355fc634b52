WITH keyed AS (
    SELECT *,
        regexp_replace(translate(lower(neighborhood), 'áéíóúüñ', 'aeiouun'), '[^a-z0-9]', '', 'g') AS place,
        regexp_replace(translate(lower(address), 'áéíóúüñ', 'aeiouun'), '[^a-z0-9]', '', 'g') AS street
    FROM live_listings
    WHERE rooms > 0 AND total_surf > 0 AND place != '' AND regexp_matches(street, '[0-9]')
)
SELECT operation, a.url AS url_a, b.url AS url_b, min(abs(a.total_surf - b.total_surf)) AS surface_gap
FROM keyed a JOIN keyed b USING (operation, place, street, rooms)
WHERE a.url < b.url AND a.page != b.page AND abs(a.total_surf - b.total_surf) <= 2
GROUP BY ALL
