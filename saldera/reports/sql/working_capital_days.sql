WITH sides AS (
    SELECT
        posting_date,
        if(
            document_type IN ('FS', 'NK') AND starts_with(account, if(direction = 1, '200-KLIENT-', '220-KLIENT-')),
            amount_pln,
            NULL
        ) AS sold,
        if(document_type = 'WB' AND direction = -1 AND starts_with(account, '200-KLIENT-'), amount_pln, NULL) AS got,
        if(document_type = 'FV' AND direction = -1 AND starts_with(account, '210'), amount_pln, NULL) AS bought,
        if(document_type = 'WB' AND direction = 1 AND starts_with(account, '210'), amount_pln, NULL) AS paid
    FROM ${account_sides}
    WHERE posting_date IS NOT NULL AND coalesce(sold, got, bought, paid) IS NOT NULL
),
month_ends AS (
    SELECT DISTINCT last_day(
        unnest(generate_series(min(posting_date), max(posting_date), INTERVAL 1 DAY))
    ) AS month_end
    FROM sides
),
periods AS (
    SELECT
        month_end,
        CAST(date_trunc('month', greatest(month_end - INTERVAL 2 MONTH, min(month_end) OVER ())) AS DATE) AS since
    FROM month_ends
),
totals AS (
    SELECT
        month_end,
        month_end - since + 1 AS day_count,
        coalesce(sum(sold), 0) - coalesce(sum(got), 0) AS receivables,
        coalesce(sum(bought), 0) - coalesce(sum(paid), 0) AS payables,
        CAST(sum(sold) FILTER (posting_date >= since) AS DOUBLE) AS sales,
        CAST(sum(bought) FILTER (posting_date >= since) AS DOUBLE) AS purchases
    FROM periods
    JOIN sides ON posting_date <= month_end
    GROUP BY 1, 2
)
SELECT
    month_end,
    receivables,
    payables,
    if(sales > 0, receivables / sales * day_count, NULL) AS days_sales_outstanding,
    if(purchases > 0, payables / purchases * day_count, NULL) AS days_payables_outstanding
FROM totals
