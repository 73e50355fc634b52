-- uses: homes = valuation_requests, home_values
FROM home_values
