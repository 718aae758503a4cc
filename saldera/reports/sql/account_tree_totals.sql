WITH levels AS (
    SELECT *, CAST(generate_subscripts(string_split(account, '-'), 1) AS INT) AS depth
    FROM ${account_sides}
    WHERE posting_date IS NOT NULL
)
SELECT
    posting_year,
    array_to_string(string_split(account, '-')[:depth], '-') AS node,
    depth,
    sum(debit) AS debit_turnover,
    sum(credit) AS credit_turnover,
    count(DISTINCT account) AS account_count
FROM levels
GROUP BY ALL
