WITH sides AS (
    SELECT *
    FROM ${account_sides}
    WHERE posting_date IS NOT NULL AND starts_with(account, '1')
),
calendar AS (
    SELECT
        account,
        CAST(
            unnest(generate_series(min(posting_date), (SELECT max(posting_date) FROM sides), INTERVAL 1 DAY)) AS DATE
        ) AS posting_date
    FROM sides
    GROUP BY account
),
flows AS (
    SELECT
        account,
        posting_date AS balance_date,
        coalesce(sum(debit), 0) AS inflow,
        coalesce(sum(credit), 0) AS outflow
    FROM calendar
    LEFT JOIN sides USING (account, posting_date)
    GROUP BY ALL
)
SELECT
    *,
    min(balance) OVER (PARTITION BY account ORDER BY balance_date RANGE INTERVAL 29 DAYS PRECEDING) AS lowest_30d
FROM (SELECT *, sum(inflow - outflow) OVER (PARTITION BY account ORDER BY balance_date) AS balance FROM flows)
