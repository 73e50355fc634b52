FROM property_history WHERE operation_type = 'Venta'
