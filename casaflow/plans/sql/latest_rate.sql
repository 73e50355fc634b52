-- uses: usable_quotes
SELECT arg_max(rate, fetched_at) AS rate FROM usable_quotes
