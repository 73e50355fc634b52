-- uses: portal_ads
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY page, operation, crawl_date) AS crawl_rows FROM portal_ads WHERE in_good_fetch
)
SELECT page, operation, crawl_date, feature_code, count(*) AS postings, count(*) / any_value(crawl_rows) AS share,
    list_contains([
        ['CFT100', 'CFT101', 'CFT1', 'CFT2', 'CFT3', 'CFT7'],
        ['icono-superficie_total', 'icono-superficie_cubierta', 'icono-cantidad_ambientes',
            'icono-cantidad_dormitorios', 'icono-cantidad_banos', 'icono-ambiente_cochera'],
        ['TOTAL_AREA', 'COVERED_AREA', 'ROOMS', 'BEDROOMS', 'FULL_BATHROOMS', 'PARKING_LOTS', 'MAINTENANCE_FEE']
    ][page + 1], feature_code) AS is_used
FROM (SELECT *, unnest(list_distinct(codes)) AS feature_code FROM counted)
GROUP BY page, operation, crawl_date, feature_code
