-- Each JSON page with the elements of its array of postings; null if that is unreadable.
SELECT * EXCLUDE (block), CASE WHEN json_type(block) = 'ARRAY' THEN block::JSON[] END AS elements
FROM (
    SELECT *, try_cast(regexp_extract_all(
        html, '(?s)id="preloadedData".*?\{"listPostings":(.*?),"listCondominium"', 1)[1] AS JSON) AS block
    FROM json_pages
)
