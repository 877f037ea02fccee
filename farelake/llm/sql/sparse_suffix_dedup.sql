-- uses: document_words
WITH placed AS (
    SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM document_words
),
windows AS (
    SELECT document, place AS start, string_agg(word, ' ') OVER ahead AS content
    FROM placed
    WINDOW ahead AS (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeated AS (SELECT document, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
covered AS (SELECT DISTINCT document, unnest(range(start, start + 50)) AS place FROM repeated),
kept AS (
    SELECT document, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (document, place)
    GROUP BY document
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (document)
