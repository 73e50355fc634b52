SELECT request_id, ubicacion, ambientes, tipo, superficie FROM batch_requests WHERE command = 'tasar'
