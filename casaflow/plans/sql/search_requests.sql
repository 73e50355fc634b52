SELECT *, MAP {'venta': 'sale', 'alquiler': 'rent'}[lower(operacion)] AS wanted_operation
FROM batch_requests
WHERE command = 'buscar'
