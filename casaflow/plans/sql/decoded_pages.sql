-- `result_pages` with the character references of Spanish text decoded, none of which stands for markup.
SELECT * REPLACE (list_reduce(
    regexp_extract_all(html, '&#?\w+;').list_distinct(),
    lambda markup, entity: replace(markup, entity, coalesce(
        chr(try_cast(replace(trim(entity, '&#;'), 'x', '0x') AS INT)),
        MAP {'amp': '&', 'nbsp': ' ', 'sup2': '²', 'aacute': 'á', 'eacute': 'é', 'iacute': 'í', 'oacute': 'ó',
            'uacute': 'ú', 'uuml': 'ü', 'ntilde': 'ñ'}[trim(entity, '&;')],
        entity)),
    html) AS html)
FROM result_pages
