-- Every card as a posting, judged on its own. This relies on the portal's usual layout of a card.
-- uses: result_pages = card_pages, decoded_pages
WITH lists AS (
    SELECT *, regexp_split_to_array(
        regexp_replace(html, '[[:space:]\x{a0}]+', ' ', 'g'), '<div [^>]*[" ]listing__item[" ]')[2:] AS rests,
        [split_part(rest, '</a></div>', 1) FOR rest IN rests] AS cards
    FROM decoded_pages
), cards AS (
    SELECT fetch_id, generate_subscripts(cards, 1)::INT AS pos, crawl_date, operation, unnest(cards) AS card FROM lists
), picked AS (
    SELECT *,
        regexp_extract_all(card, '<p class="card__price">(.*?)</p>', 1)[1] AS price_tag,
        contains(price_tag, 'card__noprice') AS on_request,
        regexp_extract_all(price_tag, 'card__currency">(.*?)<', 1)[1] AS currency_word,
        list_reverse(regexp_extract_all(card, '<li>.*?</li>')) AS items,
        [regexp_extract_all(item, '<i class="(.*?)"', 1)[1] FOR item IN items] AS codes,
        [try_cast('0' || regexp_replace(item, '<.*?>|[^0-9]', '', 'g') AS INT) FOR item IN items] AS numbers
    FROM cards
)
SELECT fetch_id, pos, crawl_date, operation,
    'https://portal-b.example' || regexp_extract_all(card, 'href="(.*?)"', 1)[1] AS url,
    'DEPARTAMENTO' AS property_type,
    if(on_request, 0, try_cast('0' || regexp_replace(price_tag, '<span.*?</span>|[^0-9]', '', 'g') AS INT)) AS price,
    if(NOT on_request AND upper(trim(currency_word)) IN ('USD', 'U$S', 'DOLARES', 'DÓLARES'), 'USD', 'ARS') AS currency,
    try_cast('0' || regexp_replace(regexp_extract(card, 'card__expenses">.*?<'), '[^0-9]', '', 'g') AS INT) AS expenses,
    coalesce(numbers[list_position(codes, 'icono-superficie_total')], 0) AS total_surf,
    coalesce(numbers[list_position(codes, 'icono-superficie_cubierta')], 0) AS covered_surf,
    coalesce(numbers[list_position(codes, 'icono-cantidad_ambientes')], 0) AS rooms,
    coalesce(numbers[list_position(codes, 'icono-cantidad_dormitorios')], 0) AS bedrooms,
    coalesce(numbers[list_position(codes, 'icono-cantidad_banos')], 0) AS bathrooms,
    trim(regexp_replace(regexp_extract_all(card, 'card__address">(.*?)</h2>', 1)[1], '<.*?>', '', 'g')) AS address,
    split_part(trim(regexp_replace(
        regexp_extract_all(card, 'card__title--primary[^>]*>(.*?)</p>', 1)[-1], '<.*?>', '', 'g')
    ), ',', 1) AS neighborhood,
    coalesce(numbers[list_position(codes, 'icono-ambiente_cochera')], 0) AS garage,
    codes,
    list_count([url, address, neighborhood, price::TEXT, expenses::TEXT, if(on_request, '', currency_word)]) = 6
        AND list_count(codes) = len(items) AND list_count(numbers) = len(items) AS is_sound
FROM picked
