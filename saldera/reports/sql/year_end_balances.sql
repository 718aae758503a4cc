WITH year_ends AS (
    SELECT unnest(generate_series(min(posting_year), max(posting_year))) AS closed
    FROM ${dated_lines}
),
balances AS (
    SELECT
        closed,
        account,
        if(direction = 1, debit_account_parent, credit_account_parent) AS account_code,
        sum(debit - credit) AS balance
    FROM ${account_sides}
    JOIN year_ends ON posting_year <= closed
    GROUP BY ALL
    HAVING balance <> 0
),
entries AS (
    FROM chart_of_accounts
    QUALIFY row_number() OVER (PARTITION BY account_code ORDER BY account_category DESC, account_type DESC) = 1
)
SELECT
    CAST(closed AS INT) AS posting_year,
    account_category,
    account_type,
    sum(greatest(balance, 0)) AS debit_balances,
    sum(greatest(-balance, 0)) AS credit_balances,
    count(*) AS open_accounts
FROM balances
LEFT JOIN entries USING (account_code)
GROUP BY ALL
