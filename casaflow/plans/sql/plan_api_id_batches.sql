-- uses: api_results
SELECT search_id, ((place + 19) // 20)::INT AS batch_no, string_agg(id, ',' ORDER BY place) AS item_ids,
    count(*)::INT AS id_count
FROM (SELECT search_id, generate_subscripts(ids, 1) AS place, unnest(ids) AS id FROM api_results)
GROUP BY ALL
