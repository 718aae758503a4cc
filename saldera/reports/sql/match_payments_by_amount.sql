WITH bills AS (
    SELECT supplier_account, posting_date, document_number, sum(amount_pln) AS amount
    FROM ${invoice_lines}
    GROUP BY ALL
    HAVING amount > 0
),
transfers AS MATERIALIZED (
    SELECT *, row_number() OVER () AS payment
    FROM (
        SELECT
            supplier_account,
            posting_date AS payment_date,
            document_number AS payment_document,
            sum(amount_pln) AS payment_amount
        FROM ${payment_lines}
        WHERE posting_date IS NOT NULL
        GROUP BY ALL
        HAVING payment_amount > 0
    )
),
options AS MATERIALIZED (
    SELECT
        payment,
        payment_amount AS due,
        amount,
        document_number AS doc,
        row_number() OVER () AS id
    FROM transfers
    JOIN bills USING (supplier_account)
    WHERE payment_date - posting_date BETWEEN 0 AND 120 AND amount <= payment_amount
),
matches AS (
    SELECT payment, [doc] AS docs
    FROM options
    WHERE amount = due
    UNION ALL
    SELECT payment, [a.doc, b.doc]
    FROM options a
    JOIN options b USING (payment)
    WHERE a.id < b.id AND a.amount + b.amount = a.due
    UNION ALL
    SELECT payment, [a.doc, b.doc, c.doc]
    FROM options a
    JOIN options b USING (payment)
    JOIN options c USING (payment)
    WHERE a.id < b.id AND b.id < c.id AND a.amount + b.amount + c.amount = a.due
),
smallest AS (
    SELECT *
    FROM matches
    QUALIFY len(docs) = min(len(docs)) OVER (PARTITION BY payment)
)
SELECT
    supplier_account,
    payment_date,
    payment_document,
    payment_amount,
    CAST(min(len(docs)) AS INT) AS set_size,
    count(docs) AS match_count,
    if(count(docs) = 1, min(array_to_string(list_sort(docs), '|')), NULL) AS invoice_documents
FROM transfers
LEFT JOIN smallest USING (payment)
GROUP BY ALL
