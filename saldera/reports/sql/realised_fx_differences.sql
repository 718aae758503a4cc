WITH bills AS (
    SELECT *
    FROM ${invoice_lines}
    WHERE posting_date IS NOT NULL AND invoice_ref <> ''
),
transfers AS (
    SELECT *, row_number() OVER () AS line
    FROM ${payment_lines}
    WHERE posting_date IS NOT NULL AND currency IN ('EUR', 'USD', 'GBP', 'CHF')
),
settled AS (
    SELECT
        line,
        p.posting_year,
        p.posting_month_num,
        p.currency,
        round(
            CAST(any_value(p.amount_original) AS DECIMAL(38, 4)) * (
                max(b.exchange_rate) FILTER (b.currency = p.currency) - any_value(p.exchange_rate)
            ),
            2
        ) AS difference
    FROM transfers p
    JOIN bills b ON p.supplier_account = b.supplier_account AND list_contains(quoted, invoice_ref)
    GROUP BY ALL
    HAVING count(DISTINCT invoice_ref) = 1
)
SELECT
    posting_year,
    posting_month_num,
    currency,
    count(*) AS payment_count,
    sum(greatest(difference, 0)) AS gain,
    sum(greatest(-difference, 0)) AS loss
FROM settled
WHERE difference IS NOT NULL
GROUP BY ALL
