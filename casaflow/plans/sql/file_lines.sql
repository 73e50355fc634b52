-- The lines after each header, with escaped quotes masked as U+0001.
-- uses: file_headers
SELECT url, names, is_ready, unnest(regexp_split_to_array(replace(csv_text, '\"', chr(1)), '\r?\n')[2:]) AS line
FROM file_headers
