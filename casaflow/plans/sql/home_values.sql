-- uses: currency_estimates, latest_rate
SELECT request_id, coalesce(sum(comparables), 0)::BIGINT AS comparables,
    (sum(trunc(estimated_value * if(currency = 'ARS', rate / rate, rate))::BIGINT) // count(*))::BIGINT AS value_ars,
    trunc(value_ars / any_value(rate))::BIGINT AS value_usd
FROM homes LEFT JOIN currency_estimates USING (request_id), latest_rate
GROUP BY request_id
