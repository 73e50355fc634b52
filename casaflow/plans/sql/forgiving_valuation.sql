-- uses: homes = corrected_requests, home_values
SELECT request_id, ubicacion, tipo, comparables, value_ars, value_usd FROM homes JOIN home_values USING (request_id)
