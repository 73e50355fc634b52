-- Each requested place that isn't a neighborhood of `places`, with the nearest one that is.
-- `levenshtein` counts bytes, so this holds for names whose folded letters are ASCII.
WITH spellings AS (
    SELECT name, count(*) FILTER (is_live) AS live_rows, count(*) FILTER (NOT is_live) AS requests,
        trim(regexp_replace(translate(lower(name), 'áéíóúüñ', 'aeiouun'), '[\x{300}-\x{36f}]', '', 'g'), ' ') AS folded
    FROM (
        SELECT neighborhood AS name, true AS is_live FROM places WHERE neighborhood != ''
        UNION ALL SELECT ubicacion, false FROM batch_requests WHERE ubicacion IS NOT NULL
    )
    GROUP BY name
)
SELECT asked.name AS ubicacion, asked.requests, known.name AS suggestion,
    levenshtein(asked.folded, known.folded)::INT AS distance
FROM spellings asked
LEFT JOIN spellings known ON known.live_rows > 0 AND levenshtein(asked.folded, known.folded) <= 2
WHERE asked.live_rows = 0
QUALIFY row_number() OVER (PARTITION BY asked.name ORDER BY distance, known.live_rows DESC, known.name) = 1
