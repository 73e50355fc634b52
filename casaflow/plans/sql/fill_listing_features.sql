-- uses: ads = raw_listings, listing_guesses
WITH choices AS (
    SELECT listing_id,
        [surface_total] || plain_surface AS surfaces,
        [bathrooms] || plain_bathrooms AS baths,
        [rooms] || plain_rooms AS room_counts,
        [bedrooms, if(list_count(room_counts) > 0, greatest(list_any_value(room_counts), 2) - 1, NULL)]
            || plain_bedrooms AS beds
    FROM listing_guesses
), filled AS (
    SELECT *, list_any_value(surfaces) AS surface_total, list_any_value(baths) AS bathrooms,
        list_any_value(room_counts) AS rooms, list_any_value(beds) AS bedrooms,
        ['stated', 'title', 'description'] AS origins
    FROM choices
)
SELECT listing_id, surface_total, bathrooms, rooms, bedrooms,
    if(surface_total IS NULL, 'none', origins[list_position(surfaces, surface_total)]) AS surface_from,
    if(bathrooms IS NULL, 'none', origins[list_position(baths, bathrooms)]) AS bathrooms_from,
    if(rooms IS NULL, 'none', origins[list_position(room_counts, rooms)]) AS rooms_from,
    if(bedrooms IS NULL, 'none', ['stated', 'rooms', 'title', 'description'][list_position(beds, bedrooms)])
        AS bedrooms_from
FROM filled
