WITH headings AS (
    SELECT crawl_date, operation, base_url, arg_min(regexp_extract_all(html, '(?s)<h1[ >].*?</h1>')[1], fetch_id) AS h1
    FROM json_pages
    WHERE page_no = 1
    GROUP BY ALL
), numbered AS (
    SELECT * EXCLUDE (h1), unnest(generate_series(
        1, try_cast('0' || regexp_replace(h1, '<.*?>|&#?\w+;|[^0-9]', '', 'g') AS INT) // 20 + 1))::INT AS page_no
    FROM headings
)
SELECT *, base_url || if(page_no = 1, '', '-pagina-' || page_no) || '.html' AS page_url FROM numbered
