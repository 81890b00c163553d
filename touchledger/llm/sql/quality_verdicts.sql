WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), all_lines AS (
    SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
    FROM texts
), lines AS (
    SELECT *,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_replace(
            regexp_replace(lower(line), '[[:punct:]\x20\x09-\x0D]', '', 'g'), '[0-9]+', '0', 'g'
        ) AS normalised,
        count(DISTINCT content) OVER (PARTITION BY source) AS host_texts
    FROM all_lines
), counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised) AS holders
    FROM lines
    WHERE line_words > 0
), by_lines AS (
    SELECT doc_id,
        count(*) - count(DISTINCT line) AS repeated_lines,
        count(*) FILTER (holders > 10 AND 1000 * holders > host_texts) AS cut_lines,
        sum(line_words) FILTER (holders > 10 AND 1000 * holders > host_texts) AS cut_words
    FROM counted
    GROUP BY doc_id
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS passage
    FROM texts
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), by_windows AS (
    SELECT doc_id, count(DISTINCT place) AS repeated_words
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeats)
    GROUP BY doc_id
), measured AS (
    SELECT *, len(words) AS n_words, (len(words) - coalesce(cut_words, 0))::BIGINT AS n_words_left
    FROM texts LEFT JOIN by_lines USING (doc_id) LEFT JOIN by_windows USING (doc_id)
)
SELECT
    doc_id,
    n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$$%&|<>]')) AS n_symbols,
    coalesce(repeated_lines, 0) AS n_dup_lines,
    coalesce(repeated_words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words_left >= 10 AND 100 * n_words_left >= 20 * n_words AS kept,
    coalesce(cut_lines, 0) AS n_boilerplate_lines,
    n_words_left
FROM measured
