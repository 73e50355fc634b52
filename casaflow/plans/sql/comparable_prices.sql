-- uses: homes = valuation_requests, currency_estimates
FROM currency_estimates
