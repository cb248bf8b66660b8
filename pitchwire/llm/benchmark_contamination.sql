-- The result of the query of this name for DuckDB, by comparing every stretch of words with every window.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), stretches AS (
    SELECT is_item, id, place, n_words,
        list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM split)
), windows AS (
    SELECT id AS item_id, words FROM stretches WHERE is_item AND len(words) = least(n_words, 10)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + size)) AS place
    FROM stretches, (SELECT DISTINCT len(words) AS size FROM windows), windows
    WHERE NOT is_item AND len(stretches.words) >= size AND stretches.words[1:size] = windows.words
), counted AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, counted.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN counted USING (id)
WHERE NOT is_item
