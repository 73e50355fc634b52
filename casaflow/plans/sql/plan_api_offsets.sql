-- uses: api_results
WITH terms AS (
    SELECT crawl_date, term, coalesce(arg_min(total, search_id) FILTER (result_offset = 0), 1000) AS announced,
        list(if(ids IS NULL, NULL, result_offset)) AS saved
    FROM api_results
    GROUP BY ALL
)
SELECT crawl_date, term, step::INT AS result_offset, list_contains(saved, step) AS is_saved
FROM terms JOIN generate_series(0, 1000, 50) steps(step) ON step <= announced
