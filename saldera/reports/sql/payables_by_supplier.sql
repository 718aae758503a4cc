WITH bills AS (
    SELECT supplier_account, count(*) AS n, sum(amount_pln) AS pln, max(posting_date) AS latest
    FROM ${invoice_lines}
    GROUP BY ALL
),
transfers AS (
    SELECT supplier_account, count(*) AS n, sum(amount_pln) AS pln, max(posting_date) AS latest
    FROM ${payment_lines}
    GROUP BY ALL
),
pairs AS (
    SELECT credit_account AS supplier_account, avg(days_outstanding) AS mean_days
    FROM ${accounts_payable}
    WHERE payment_status = 'paid'
    GROUP BY ALL
)
SELECT
    supplier_account,
    coalesce(bills.n, 0) AS invoice_lines,
    coalesce(transfers.n, 0) AS payment_lines,
    coalesce(bills.pln, 0) AS invoiced,
    coalesce(transfers.pln, 0) AS paid,
    invoiced - paid AS balance,
    bills.latest AS last_invoice_date,
    transfers.latest AS last_payment_date,
    mean_days
FROM bills
FULL JOIN transfers USING (supplier_account)
LEFT JOIN pairs USING (supplier_account)
