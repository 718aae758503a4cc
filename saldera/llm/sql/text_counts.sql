WITH windows AS (
    SELECT *, if(count(*) OVER ahead = 5, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM ${document_words}
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
judged AS (
    SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS is_repeated
    FROM windows
),
marked AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS in_repeat
    FROM judged
),
texts AS (
    SELECT
        doc_id,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS symbols,
        regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS filled_lines,
        len(filled_lines) - len(list_distinct(filled_lines)) AS dup_lines
    FROM documents
)
SELECT
    doc_id,
    count(word) AS n_words,
    CAST(coalesce(sum(length(word)), 0) AS BIGINT) AS word_chars,
    any_value(symbols) AS n_symbols,
    any_value(dup_lines) AS n_dup_lines,
    count(*) FILTER (in_repeat) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts
LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
