-- As `file_lines`, after the line breaks between a pair of quotes have become spaces.
-- uses: file_headers
SELECT url, names, is_ready,
    unnest(regexp_split_to_array(array_to_string(list_transform(
        split(replace(csv_text, '\"', chr(1)), '"'),
        lambda part, i: if(i % 2 = 0, regexp_replace(part, '\r?\n', ' ', 'g'), part)), '"'), '\r?\n')[2:]) AS line
FROM file_headers
