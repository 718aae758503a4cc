WITH paydays AS (
    SELECT supplier_account, posting_date AS payment_date, sum(amount_pln) AS paid_pln
    FROM ${payment_lines}
    GROUP BY ALL
    HAVING paid_pln > 0
),
activity AS (
    SELECT DISTINCT unnest([debit_account, credit_account]) AS supplier_account, posting_date
    FROM ${classified_lines}
)
SELECT
    paydays.*,
    max(posting_date) AS last_active,
    CAST(payment_date - last_active AS INT) AS days_idle
FROM paydays
JOIN activity USING (supplier_account)
WHERE posting_date < payment_date
GROUP BY 1, 2, 3
HAVING days_idle > 180
