WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS list
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(list), 13) AS size FROM texts WHERE is_item AND len(list) > 0
), phrases AS (
    SELECT id, is_item, size, unnest(range(1, len(list) - size + 2)) AS place,
        unnest([array_to_string(list[n : n + size - 1], ' ') FOR n IN range(1, len(list) - size + 2)]) AS phrase
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(list), 13)
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.place, found.place + found.size)) AS place
    FROM phrases AS found JOIN phrases AS item USING (phrase)
    WHERE item.is_item AND NOT found.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(list) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
