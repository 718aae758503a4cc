WITH sides AS (
    SELECT debit_account AS account, debit_account_parent AS parent_account, true AS is_debit
    FROM ${journal_lines}
    UNION ALL
    SELECT credit_account, credit_account_parent, false
    FROM ${journal_lines}
),
accounts AS (
    SELECT
        account,
        parent_account,
        (SELECT count(*) FROM chart_of_accounts WHERE account_code = parent_account) AS chart_rows,
        count(*) FILTER (is_debit) AS debit_lines,
        count(*) FILTER (NOT is_debit) AS credit_lines
    FROM sides
    GROUP BY account, parent_account
)
SELECT
    account,
    parent_account,
    account[:1] AS account_group,
    chart_rows,
    CASE
        WHEN account = '' THEN 'blank'
        WHEN parent_account IS NULL THEN 'no_parent'
        WHEN chart_rows = 0 THEN 'not_in_chart'
        WHEN chart_rows > 1 THEN 'ambiguous'
        ELSE 'mapped'
    END AS status,
    debit_lines,
    credit_lines
FROM accounts
