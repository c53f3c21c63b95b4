WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item, width, words[place:place + width - 1] AS passage
    FROM (SELECT *, least(len(words), 10) AS width,
                 unnest(range(1, len(words) - least(len(words), 10) + 2)) AS place
          FROM texts WHERE is_item AND len(words) > 0)
), stretches AS (
    SELECT id, place, words[place:place + width - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place
          FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT id, item, unnest(range(place, place + width)) AS word
          FROM stretches JOIN windows USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
