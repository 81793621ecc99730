WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), placed AS (
    SELECT is_item, id, len(words) AS size, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
), windows AS (
    SELECT is_item, id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS spelled
    FROM placed JOIN widths ON NOT is_item OR width = least(size, 10)
    QUALIFY place + width - 1 <= size
), matches AS (
    SELECT d.id, i.id::VARCHAR AS item_id, d.place, d.width, d.place - i.place AS shift,
           d.place - row_number() OVER (
               PARTITION BY d.id, i.id, d.place - i.place ORDER BY d.place) AS quotation
    FROM windows d JOIN windows i ON d.spelled = i.spelled AND i.is_item AND NOT d.is_item
), hits AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS place,
           count(*) OVER (PARTITION BY id, item_id, shift, quotation) + width - 1 AS length
    FROM matches
), summed AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items,
           max(length) AS longest_match
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated, coalesce(longest_match, 0) AS longest_match
FROM worded LEFT JOIN summed USING (id)
WHERE NOT is_item
