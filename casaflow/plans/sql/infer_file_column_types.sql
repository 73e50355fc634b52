-- uses: csv_lines = file_lines, file_fields
WITH columns AS (
    SELECT url, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM file_headers
    WHERE csv_text != ''
)
SELECT url, column_no, column_name, count(texts[column_no]) AS filled,
    CASE
        WHEN filled = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(texts[column_no], '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(texts[column_no], '-?[0-9]+([.][0-9]+)?|NaN')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM columns LEFT JOIN file_fields USING (url)
GROUP BY url, column_no, column_name
