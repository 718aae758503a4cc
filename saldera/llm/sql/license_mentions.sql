WITH texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM texts
),
mentions AS (
    SELECT
        doc_id,
        place,
        CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER reading = 'license' THEN word
            WHEN word = 'general' AND lead(word) OVER reading = 'public' AND lead(word, 2) OVER reading = 'license'
                THEN 'gpl'
        END AS license
    FROM numbered
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY license IS NOT NULL
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT license, ',' ORDER BY license), '') AS base_labels
FROM texts
LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id
