WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT id, least(len(words), 13) AS width, unnest([
        array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))
    ]) AS passage
    FROM worded
    WHERE side = 'item' AND len(words) > 0
), passages AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM worded, (SELECT DISTINCT width FROM windows)
    WHERE side = 'document'
), hits AS (
    SELECT p.id, w.id::VARCHAR AS item, unnest(range(p.start, p.start + p.width)) AS place
    FROM passages p JOIN windows w USING (passage)
), totals AS (
    SELECT id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item))) AS items
    FROM hits
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE side = 'document'
