WITH links AS (
    SELECT crawl_date, operation, base_url,
        arg_min(regexp_extract_all(html, 'pagination__page[ "][^>]*>(<a .*?</a>)', 1)[-2], fetch_id) AS link
    FROM card_pages
    WHERE page_no = 1
    GROUP BY ALL
)
SELECT crawl_date, operation, base_url, page_no::INT AS page_no,
    base_url || if(page_no = 1, '', '-pagina-' || page_no) AS page_url
FROM links
JOIN generate_series(1, 99) numbers(page_no)
    ON page_no <= try_cast(regexp_replace(link, '<.*?>|&#?\w+;|[^0-9]', '', 'g') AS INT)
