-- Every window of eight words is written out and counted. Sources are taken to be plain host names.
WITH split AS (
    SELECT doc_id, nullif(lower(trim(source)), '') AS host, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), covered AS (
    SELECT doc_id
    FROM (SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, eight) > 1 AS is_repeat FROM windows)
    QUALIFY bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)
), measured AS MATERIALIZED (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 100 * n_dup_lines > 30 * len(lines) AS any_failed
    FROM split LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY ALL) USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n_docs, avg(any_failed::INT) AS rate FROM measured WHERE host IS NOT NULL GROUP BY ALL
), moments AS (
    SELECT *, avg(rate) OVER () AS mean, var_samp(rate) OVER () AS spread, avg(1 / n_docs) OVER () AS chance FROM hosts
), verdicts AS (
    SELECT host, (spread / (mean * (1 - mean)) - chance) / (1 - chance) AS correlation,
        if(correlation <= 0, 1000, least(greatest(1 / correlation - 1, 2), 1000)) AS weight,
        (rate * n_docs + mean * weight) / (n_docs + weight) AS host_failure_rate,
        host_failure_rate > 0.5 AND rate > 0.5 AS rejected
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND rejected IS NOT TRUE AS kept, host, host_failure_rate, rejected IS TRUE AS host_rejected
FROM measured LEFT JOIN verdicts USING (host)
