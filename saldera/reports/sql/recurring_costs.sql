WITH lines AS (
    SELECT
        *,
        CAST(date_trunc('month', posting_date) AS DATE) AS month_start,
        posting_year * 12 + posting_month_num - dense_rank() OVER (
            PARTITION BY supplier_account, debit_account, currency, amount_original
            ORDER BY posting_year, posting_month_num
        ) AS run
    FROM ${invoice_lines}
    WHERE posting_date IS NOT NULL AND debit_group = '4' AND amount_original > 0
)
SELECT
    supplier_account,
    debit_account AS cost_account,
    currency,
    amount_original AS fee,
    min(month_start) AS first_month,
    max(month_start) AS last_month,
    CAST(count(DISTINCT month_start) AS INT) AS month_count,
    sum(amount_pln) AS total_pln
FROM lines
GROUP BY 1, 2, 3, 4, run
HAVING month_count >= 3
