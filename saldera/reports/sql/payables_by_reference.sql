WITH bills AS (
    SELECT
        supplier_account,
        invoice_ref,
        min(posting_date) AS invoice_date,
        sum(amount_pln) AS invoice_amount
    FROM ${invoice_lines}
    WHERE posting_date IS NOT NULL AND invoice_ref <> ''
    GROUP BY ALL
),
named AS (
    SELECT bills.*, count(posting_date) AS payment_count, min(posting_date) AS first_payment_date
    FROM bills
    LEFT JOIN ${payment_lines} p ON p.supplier_account = bills.supplier_account AND list_contains(quoted, invoice_ref)
    GROUP BY ALL
)
SELECT
    *,
    if(payment_count > 0, 'paid', 'outstanding') AS payment_status,
    CAST(
        coalesce(first_payment_date, (SELECT max(posting_date) FROM ${invoice_lines})) - invoice_date AS INT
    ) AS days_outstanding
FROM named
