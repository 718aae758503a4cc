WITH transfers AS (
    SELECT DISTINCT
        supplier_account,
        currency,
        amount_original,
        posting_date AS payment_date,
        document_number
    FROM ${payment_lines}
    WHERE posting_date IS NOT NULL AND amount_original > 0
)
SELECT
    *,
    lag(document_number) OVER in_order AS previous_document,
    CAST(payment_date - lag(payment_date) OVER in_order AS INT) AS days_apart
FROM transfers
WINDOW in_order AS (PARTITION BY supplier_account, currency, amount_original ORDER BY payment_date, document_number)
QUALIFY days_apart <= 14
