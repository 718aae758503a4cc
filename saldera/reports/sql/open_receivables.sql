-- Every customer document at every month end since it was posted, with what was then unpaid of it.
WITH documents AS (
    SELECT customer, posting_date, document_number, sum(debt) AS net
    FROM ${customer_movements}
    WHERE posting_date IS NOT NULL
    GROUP BY ALL
),
month_ends AS (
    SELECT DISTINCT last_day(
        unnest(generate_series(min(posting_date), max(posting_date), INTERVAL 1 DAY))
    ) AS month_end
    FROM documents
)
SELECT
    *,
    month_end - posting_date AS age,
    sum(greatest(net, 0)) OVER (
        PARTITION BY month_end, customer ORDER BY posting_date, document_number
    ) + sum(least(net, 0)) OVER (PARTITION BY month_end, customer) AS uncovered,
    greatest(least(net, uncovered), 0) AS unpaid
FROM month_ends
JOIN documents ON posting_date <= month_end
