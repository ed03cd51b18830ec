WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), passages AS (
    SELECT id AS item_id, least(len(words), 10) AS size, unnest(list_transform(
        generate_series(1, greatest(len(words) - 9, 1)), lambda i: array_to_string(words[i:i + 9], ' '))) AS passage
    FROM worded WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id AS doc_id, unnest(generate_series(1, len(words) - size + 1)) AS first_word, unnest(list_transform(
        generate_series(1, len(words) - size + 1), lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM worded, (SELECT DISTINCT size FROM passages) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + size)) AS word
    FROM stretches JOIN passages USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals ON id = totals.doc_id
WHERE NOT is_item
