-- uses: file_headers
SELECT url, count(listed.url) AS entries,
    CASE WHEN entries = 0 THEN 'unlisted' WHEN bool_or(NOT loaded) THEN 'pending' WHEN bool_or(loaded) THEN 'loaded'
        ELSE 'unflagged' END AS load_state,
    any_value(CASE WHEN found.url IS NULL THEN 'missing' WHEN csv_text IS NULL THEN 'unreadable'
        WHEN is_ready THEN 'ready' ELSE 'bad_header' END) AS file_state
FROM file_manifest listed FULL JOIN file_headers found USING (url)
GROUP BY url
