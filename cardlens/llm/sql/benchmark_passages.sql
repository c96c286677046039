WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    )
), windows AS (
    SELECT CAST(id AS VARCHAR) AS item, least(len(words), 10) AS size, unnest(
        [array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))]
    ) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS place, unnest(
        [array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]
    ) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word_no) AS hit_words, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (
        SELECT id, item, unnest(range(place, place + size)) AS word_no
        FROM runs JOIN windows USING (size, passage)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
