WITH last_day_lines AS (
    SELECT *
    FROM ${dated_lines}
    WHERE amount_original IS NOT NULL AND exchange_rate > 0
    QUALIFY posting_date = max(posting_date) OVER (PARTITION BY currency)
),
rates AS (
    SELECT currency, list_sort(list(exchange_rate))[(count(*) + 1) // 2] AS closing_rate
    FROM last_day_lines
    GROUP BY currency
),
balances AS (
    SELECT
        account,
        currency,
        sum(if(direction = 1, amount_original, -amount_original)) AS balance_original,
        sum(debit) - sum(credit) AS balance_pln
    FROM ${account_sides}
    WHERE posting_date IS NOT NULL
        AND amount_original IS NOT NULL
        AND currency IN ('EUR', 'USD', 'GBP', 'CHF')
        AND regexp_matches(account, '^(1|200|210)')
    GROUP BY ALL
)
SELECT
    *,
    round(balance_original * closing_rate, 2) AS revalued_pln,
    revalued_pln - balance_pln AS difference
FROM balances
LEFT JOIN rates USING (currency)
