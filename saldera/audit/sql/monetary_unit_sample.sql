WITH documents AS (
    SELECT
        document_number,
        sum(abs(amount_pln)) AS document_value,
        sum(sum(abs(amount_pln))) OVER (ORDER BY document_number) AS cumulative_value
    FROM ${journal_lines}
    GROUP BY 1
),
points AS (
    SELECT unnest(generate_series(125000, CAST(max(cumulative_value) AS BIGINT), 250000)) AS point
    FROM documents
)
SELECT documents.*, count(*) AS hits
FROM documents
JOIN points ON point > cumulative_value - document_value AND point <= cumulative_value
GROUP BY ALL
