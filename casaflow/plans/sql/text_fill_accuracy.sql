-- uses: ads = raw_listings, listing_guesses
WITH trials(rule_set, feature, given, guesses) AS (
    SELECT 'effective', 'surface_total', surface_total, plain_surface FROM listing_guesses
    UNION ALL SELECT 'effective', 'bathrooms', bathrooms, plain_bathrooms FROM listing_guesses
    UNION ALL SELECT 'effective', 'rooms', rooms, plain_rooms FROM listing_guesses
    UNION ALL SELECT 'labelled', 'surface_total', surface_total, labelled_surface FROM listing_guesses
    UNION ALL SELECT 'labelled', 'bathrooms', bathrooms, labelled_bathrooms FROM listing_guesses
    UNION ALL SELECT 'labelled', 'rooms', rooms, labelled_rooms FROM listing_guesses
)
SELECT rule_set, feature, count(given) AS stated, count(coalesce(guesses[1], guesses[2])) AS found,
    count(*) FILTER (coalesce(guesses[1], guesses[2]) = trunc(given)) AS agreed,
    agreed / nullif(found, 0) AS agreement
FROM (VALUES ('effective'), ('labelled')) rule_sets(rule_set)
CROSS JOIN (VALUES ('surface_total'), ('bathrooms'), ('rooms')) features(feature)
LEFT JOIN (FROM trials WHERE NOT isnan(given)) USING (rule_set, feature)
GROUP BY rule_set, feature
