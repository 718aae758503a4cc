WITH items AS (
    SELECT
        *,
        CASE
            WHEN age <= 30 THEN '0_30'
            WHEN age <= 60 THEN '31_60'
            WHEN age <= 90 THEN '61_90'
            ELSE 'over_90'
        END AS age_band,
        max(month_end) OVER () AS as_of,
        lead(unpaid, 12) OVER (PARTITION BY customer, posting_date, document_number ORDER BY month_end) AS unpaid_later
    FROM ${open_receivables}
),
rates AS (
    SELECT age_band, CAST(sum(unpaid_later) AS DOUBLE) / CAST(sum(unpaid) AS DOUBLE) AS loss_rate
    FROM items
    WHERE unpaid > 0 AND unpaid_later IS NOT NULL
    GROUP BY ALL
)
SELECT
    '200-KLIENT-' || customer AS customer_account,
    age_band,
    as_of,
    sum(unpaid) AS open_amount,
    loss_rate,
    CAST(sum(unpaid) AS DOUBLE) * loss_rate AS allowance
FROM items
LEFT JOIN rates USING (age_band)
WHERE month_end = as_of AND unpaid > 0
GROUP BY customer, age_band, as_of, loss_rate
