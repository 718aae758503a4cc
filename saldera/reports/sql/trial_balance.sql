WITH months AS (
    SELECT
        account,
        posting_year,
        posting_month_num,
        sum(debit) AS debit_turnover,
        sum(credit) AS credit_turnover
    FROM ${account_sides}
    WHERE posting_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    account,
    posting_year,
    posting_month_num,
    coalesce(sum(debit_turnover - credit_turnover) OVER earlier, 0) AS opening_balance,
    debit_turnover,
    credit_turnover,
    opening_balance + debit_turnover - credit_turnover AS closing_balance
FROM months
WINDOW earlier AS (
    PARTITION BY account ORDER BY posting_year, posting_month_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
