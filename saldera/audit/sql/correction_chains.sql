WITH RECURSIVE lines AS (
    SELECT *
    FROM ${journal_lines}
    WHERE document_type IN ('FS', 'NK') AND invoice_number <> ''
),
notes AS (
    SELECT
        invoice_number AS note_number,
        sum(if(starts_with(debit_account, '200'), amount_pln, 0)) AS note_amount
    FROM lines
    WHERE document_type = 'NK'
    GROUP BY ALL
),
targets AS (
    SELECT invoice_number AS note_number, min(word) AS target
    FROM (
        SELECT invoice_number, unnest(regexp_split_to_array(description, '[\s\pZ,;]')) AS word
        FROM lines
        WHERE document_type = 'NK'
    )
    WHERE word <> invoice_number AND word IN (SELECT invoice_number FROM lines)
    GROUP BY ALL
),
chains AS (
    SELECT note_number, target AS root_invoice, 1 AS depth
    FROM targets
    WHERE target NOT IN (SELECT note_number FROM notes)
    UNION ALL
    SELECT targets.note_number, root_invoice, depth + 1
    FROM targets
    JOIN chains ON target = chains.note_number
)
SELECT note_number, target, root_invoice, depth, note_amount
FROM notes
LEFT JOIN targets USING (note_number)
LEFT JOIN chains USING (note_number)
