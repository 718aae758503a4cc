-- Invoices minus payments per supplier, date and document.
SELECT supplier_account, posting_date, document_number, sum(amount_pln) AS net
FROM (
    SELECT supplier_account, posting_date, document_number, amount_pln
    FROM ${invoice_lines}
    UNION ALL
    SELECT supplier_account, posting_date, document_number, -amount_pln
    FROM ${payment_lines}
)
WHERE posting_date IS NOT NULL
GROUP BY ALL
