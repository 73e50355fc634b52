-- uses: batch_search_counts
WITH obstacles AS (
    SELECT request_id, list_distinct([
        if(neighborhood != ubicacion, 'neighborhood', NULL), if(rooms != ambientes, 'rooms', NULL),
        if(price != precio, 'price', NULL), if(currency != upper(moneda), 'currency', NULL),
        if(property_type != upper(tipo), 'property_type', NULL)]) AS unmet
    FROM search_requests JOIN batch_search_counts USING (request_id) JOIN live_listings ON operation = wanted_operation
    WHERE matches = 0
)
SELECT request_id, unmet[1] AS dropped_filter, count(*) AS matches
FROM obstacles
WHERE len(unmet) = 1
GROUP BY request_id, dropped_filter
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY matches DESC, dropped_filter) = 1
