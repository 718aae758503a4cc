WITH bills AS (
    SELECT
        supplier_account,
        CAST(date_trunc('week', posting_date) AS DATE) AS week_start,
        sum(amount_pln) AS gross
    FROM ${invoice_lines}
    WHERE posting_date IS NOT NULL
    GROUP BY 1, 2, document_number
)
SELECT
    supplier_account,
    week_start,
    count(*) AS invoice_count,
    max(gross) AS largest_pln,
    sum(gross) AS total_pln
FROM bills
WHERE gross > 0 AND gross <= 15000
GROUP BY ALL
HAVING total_pln > 15000
