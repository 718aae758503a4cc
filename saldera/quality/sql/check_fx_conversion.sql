WITH rates AS (
    SELECT currency, document_date, list_sort(list(exchange_rate))[(count(*) + 1) // 2] AS day_rate
    FROM ${journal_lines}
    WHERE exchange_rate IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    document_number,
    document_date,
    currency,
    amount_original,
    exchange_rate,
    amount_pln,
    day_rate,
    CASE
        WHEN amount_original IS NULL OR exchange_rate IS NULL THEN 'missing_input'
        WHEN abs(CAST(amount_original AS DECIMAL(38, 4)) * exchange_rate - amount_pln) > 0.01 THEN 'wrong_product'
        WHEN abs(exchange_rate - day_rate) > 0.05 * abs(day_rate) THEN 'odd_rate'
    END AS problem
FROM ${journal_lines}
LEFT JOIN rates USING (currency, document_date)
WHERE problem IS NOT NULL
