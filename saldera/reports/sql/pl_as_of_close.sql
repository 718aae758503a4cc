WITH lines AS (
    SELECT
        *,
        coalesce(entered_at >= date_trunc('month', posting_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY, false) AS late
    FROM ${pl_lines}
    WHERE posting_date IS NOT NULL AND account_category IN ('revenue', 'cost')
)
SELECT
    posting_year,
    posting_month_num,
    sum(if(late, 0, earned - spent)) AS profit_at_close,
    sum(if(late, earned, 0)) AS late_revenue,
    sum(if(late, spent, 0)) AS late_cost,
    sum(earned - spent) AS profit_final,
    count(*) FILTER (late) AS late_lines
FROM lines
GROUP BY ALL
