-- The fields of each good one of `csv_lines`: commas outside quotes separate them.
WITH cut AS (
    SELECT *, split(line, '"') AS parts,
        split(array_to_string(list_transform(
            parts, lambda part, i: if(i % 2 = 1, replace(part, ',', chr(2)), part)), ''), chr(2)) AS cells
    FROM csv_lines
)
SELECT url, names, is_ready, [nullif(replace(cell, chr(1), '"'), '') FOR cell IN cells] AS texts
FROM cut
WHERE len(parts) % 2 = 1 AND len(cells) = len(names)
