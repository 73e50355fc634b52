-- Each export's column names, and whether it has all that are needed.
SELECT url, csv_text, [trim(name, '"') FOR name IN split(regexp_split_to_array(csv_text, '\r?\n')[1], ',')] AS names,
    list_has_all(names, ['created_on', 'l2', 'l3', 'rooms', 'bedrooms', 'bathrooms', 'surface_total',
        'surface_covered', 'price', 'currency', 'property_type', 'operation_type', 'title', 'description']) AS is_ready
FROM listing_files
