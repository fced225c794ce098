WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
grams AS (
    SELECT item_id, len(gram) AS size, gram
    FROM (
        SELECT item_id,
               unnest([words[n : n + 9] FOR n IN generate_series(1, greatest(len(words) - 9, 1))])
                   AS gram
        FROM texts
        WHERE doc_id IS NULL AND len(words) > 0
    )
),
windows AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
           unnest([words[n + 1 : n + size] FOR n IN range(len(words) - size + 1)]) AS gram
    FROM texts, (SELECT DISTINCT size FROM grams)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit_words, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM windows JOIN grams USING (gram)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(item_list, '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
