WITH bills AS ${invoice_lines},
transfers AS (
    SELECT supplier_account, posting_date AS paid_on, amount_pln AS paid
    FROM ${payment_lines}
)
SELECT
    document_number,
    invoice_number,
    posting_date AS invoice_date,
    counterparty_name,
    counterparty_nip,
    amount_pln AS invoice_amount_pln,
    credit_account,
    currency,
    paid_on AS payment_date,
    paid AS payment_amount_pln,
    if(paid_on IS NULL, 'outstanding', 'paid') AS payment_status,
    CAST(coalesce(paid_on, (SELECT max(posting_date) FROM bills)) - posting_date AS INT) AS days_outstanding
FROM bills
LEFT JOIN transfers USING (supplier_account)
