WITH items AS (
    SELECT
        *,
        as_of - posting_date AS age,
        sum(greatest(net, 0)) OVER (
            PARTITION BY supplier_account ORDER BY posting_date, document_number
        ) + sum(least(net, 0)) OVER (PARTITION BY supplier_account) AS uncovered,
        greatest(least(net, uncovered), 0) AS unpaid
    FROM (SELECT *, (SELECT max(posting_date) FROM ${invoice_lines}) AS as_of FROM ${supplier_documents})
    WHERE posting_date <= as_of
)
SELECT
    supplier_account,
    as_of,
    sum(if(age <= 30, unpaid, 0)) AS open_0_30,
    sum(if(age BETWEEN 31 AND 60, unpaid, 0)) AS open_31_60,
    sum(if(age BETWEEN 61 AND 90, unpaid, 0)) AS open_61_90,
    sum(if(age > 90, unpaid, 0)) AS open_over_90,
    greatest(-sum(net), 0) AS overpaid
FROM items
GROUP BY ALL
HAVING sum(net) <> 0
