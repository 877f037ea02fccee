WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT row_number() OVER (ORDER BY is_item, id, text) AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0),
placed AS (
    SELECT number, is_item, id, size, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 10)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content
    FROM placed
    WINDOW ahead AS (
        PARTITION BY number, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    )
    QUALIFY count(*) OVER ahead = size
),
occurrences AS (
    SELECT doc.number, item.id::VARCHAR AS item_id,
           unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM windows AS doc JOIN windows AS item USING (content)
    WHERE item.is_item AND NOT doc.is_item
),
hits AS (
    SELECT number, count(DISTINCT place) AS n_places, count(DISTINCT item_id) AS n_ids,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM occurrences GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_places, 0) AS n_hit, coalesce(n_ids, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_places IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (number)
WHERE NOT is_item
