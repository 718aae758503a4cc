WITH customers AS (
    SELECT
        month_end,
        customer,
        sum(net) AS balance,
        sum(if(age <= 30, unpaid, 0)) AS open_0_30,
        sum(if(age BETWEEN 31 AND 60, unpaid, 0)) AS open_31_60,
        sum(if(age BETWEEN 61 AND 90, unpaid, 0)) AS open_61_90,
        sum(if(age > 90, unpaid, 0)) AS open_over_90
    FROM ${open_receivables}
    GROUP BY ALL
)
SELECT
    month_end,
    sum(COLUMNS('^open_')),
    sum(greatest(-balance, 0)) AS overpaid,
    count(*) FILTER (balance > 0) AS open_customers
FROM customers
GROUP BY month_end
