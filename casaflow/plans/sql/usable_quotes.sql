FROM (SELECT fetched_at, try_cast(try_cast(body AS JSON) ->> '$.blue.value_sell' AS DOUBLE) AS rate FROM fx_quotes)
WHERE rate > 0
