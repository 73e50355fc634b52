-- Each search with its announced total and its ids; the ids are null if it failed.
SELECT * EXCLUDE (response), try_cast(response ->> '$.paging.total' AS BIGINT) AS total,
    CASE WHEN json_type(response, '$.results') = 'ARRAY'
        THEN [id FOR id IN (response ->> '$.results[*].id') IF id IS NOT NULL] END AS ids
FROM (SELECT *, try_cast(body AS JSON) AS response FROM api_searches)
