-- What each set of text rules reads from the title (first element) and the description (second) of `ads`.
SELECT *,
    [CASE WHEN NOT (contains(t, 'superficie total:') OR contains(t, 'sup. total:'))
        THEN try_cast(regexp_extract(t, '([0-9]+)[[:space:]]*m', 1) AS INT) END FOR t IN texts] AS plain_surface,
    [try_cast(regexp_extract(t, '([0-9]+) baño', 1) AS INT) FOR t IN texts] AS plain_bathrooms,
    [if(contains(t, 'mono'), 1, try_cast(regexp_extract(t, '([0-9]+) amb', 1) AS INT)) FOR t IN texts] AS plain_rooms,
    [try_cast(regexp_extract(t, '([0-9]+) dormitorio', 1) AS INT) FOR t IN texts] AS plain_bedrooms,
    [try_cast(coalesce(
        regexp_extract_all(t, 'superficie total:[[:space:]]*([0-9]+)', 1)[1],
        regexp_extract_all(t, 'sup[.] total:[[:space:]]*([0-9]+)', 1)[1],
        regexp_extract_all(t, '([0-9]+)[[:space:]]*m', 1)[1]) AS INT) FOR t IN texts] AS labelled_surface,
    [try_cast(coalesce(
        regexp_extract_all(t, '([0-9]+) baño', 1)[1],
        regexp_extract_all(t, 'baños:[[:space:]]*([0-9]+)', 1)[1],
        if(contains(t, 'baño completo'), '1', NULL)) AS INT) FOR t IN texts] AS labelled_bathrooms,
    [try_cast(coalesce(
        if(contains(t, 'mono'), '1', NULL),
        regexp_extract_all(t, '([0-9]+) amb', 1)[1],
        regexp_extract_all(t, 'ambientes:[[:space:]]*([0-9]+)', 1)[1]) AS INT) FOR t IN texts] AS labelled_rooms,
    [try_cast(coalesce(
        regexp_extract_all(t, '([0-9]+) dormitorio', 1)[1],
        regexp_extract_all(t, 'dormitorios:[[:space:]]*([0-9]+)', 1)[1]) AS INT) FOR t IN texts] AS labelled_bedrooms
FROM (SELECT *, [lower(title), lower(replace(description, chr(10), ' '))] AS texts FROM ads)
