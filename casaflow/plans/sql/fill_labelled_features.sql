-- uses: ads = raw_listings, listing_guesses
SELECT listing_id,
    coalesce(surface_total, labelled_surface[1], labelled_surface[2]) AS surface_total,
    coalesce(bathrooms, labelled_bathrooms[1], labelled_bathrooms[2]) AS bathrooms,
    known_rooms AS rooms,
    coalesce(bedrooms, if(known_rooms IS NULL, NULL, greatest(known_rooms, 2) - 1),
        labelled_bedrooms[1], labelled_bedrooms[2]) AS bedrooms
FROM (SELECT *, coalesce(rooms, labelled_rooms[1], labelled_rooms[2]) AS known_rooms FROM listing_guesses)
