-- uses: valuation_requests, places = sale_ads, nearest_names
SELECT request_id, coalesce(suggestion, ubicacion) AS ubicacion, ambientes,
    coalesce(MAP {'departamento': 'Departamento', 'ph': 'PH', 'casa': 'Casa'}[lower(tipo)], tipo) AS tipo, superficie
FROM valuation_requests LEFT JOIN nearest_names USING (ubicacion)
