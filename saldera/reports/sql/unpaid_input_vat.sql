-- Amounts are worked out in whole ten-thousandths.
WITH bills AS (
    SELECT
        supplier_account,
        invoice_ref,
        min(posting_date) AS invoice_date,
        min(posting_date) + 121 AS overdue_on,
        sum(amount_pln) AS invoice_amount,
        sum(if(debit_account = '223-1', amount_pln, 0)) AS input_vat,
        CAST(sum(amount_pln) * 10000 AS HUGEINT) AS gross
    FROM ${invoice_lines}
    WHERE posting_date IS NOT NULL AND invoice_ref <> ''
    GROUP BY ALL
    HAVING invoice_amount > 0
),
payments AS (
    SELECT
        supplier_account,
        posting_date,
        list_sort(list_distinct(list_append(quoted, ''))) AS wording,
        CAST(sum(amount_pln) * 10000 AS HUGEINT) AS amount
    FROM ${payment_lines}
    GROUP BY ALL
),
shares AS (
    SELECT
        bills.supplier_account,
        invoice_ref,
        posting_date,
        amount * gross // sum(gross) OVER (PARTITION BY bills.supplier_account, posting_date, wording) AS share
    FROM bills
    JOIN payments ON payments.supplier_account = bills.supplier_account AND list_contains(wording, invoice_ref)
),
settled AS (
    SELECT bills.*, least(greatest(sum(share) FILTER (posting_date < overdue_on), 0), any_value(gross)) AS paid
    FROM bills
    LEFT JOIN shares USING (supplier_account, invoice_ref)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (gross, paid),
    CAST(paid AS BIGINT) * 0.0001 AS paid_in_time,
    round(CAST(CAST(input_vat * 10000 AS HUGEINT) * (gross - paid) // gross AS BIGINT) * 0.0001, 2) AS vat_to_repay
FROM settled
WHERE vat_to_repay > 0 AND overdue_on <= (SELECT max(posting_date) FROM ${invoice_lines})
