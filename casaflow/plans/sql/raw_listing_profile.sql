WITH measured AS (
    SELECT {
        total: count(*),
        null_count: count(*) - count(COLUMNS(*)),
        blank_count: count(nullif(
            if(typeof(COLUMNS(*)) = 'DOUBLE', COLUMNS(*)::VARCHAR LIKE '%nan', trim(COLUMNS(*)::VARCHAR, ' ') = ''),
            false)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        max_length: max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))::INT
    } AS "\0"
    FROM raw_listings
)
SELECT column_name, unnest(measures) FROM (UNPIVOT measured ON COLUMNS(*) INTO NAME column_name VALUE measures)
