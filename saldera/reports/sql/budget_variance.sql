WITH actuals AS (
    SELECT posting_year, posting_month_num, account_code, sum(amount_pln) AS actual
    FROM ${pl_lines}
    WHERE account_category = 'cost' AND posting_date IS NOT NULL
    GROUP BY ALL
),
plans AS (
    SELECT budget_year AS posting_year, budget_month AS posting_month_num, account_code, sum(amount_pln) AS planned
    FROM budget
    WHERE budget_year IS NOT NULL AND budget_month BETWEEN 1 AND 12 AND amount_pln IS NOT NULL
        AND account_code IN (SELECT account_code FROM chart_of_accounts WHERE account_category = 'cost')
    GROUP BY ALL
),
months AS (
    SELECT *, coalesce(actual, 0) - coalesce(planned, 0) AS variance_pln
    FROM actuals
    FULL JOIN plans USING (posting_year, posting_month_num, account_code)
)
SELECT
    posting_year,
    posting_month_num,
    account_code,
    coalesce(actual, 0) AS actual_pln,
    coalesce(planned, 0) AS budget_pln,
    variance_pln,
    if(planned > 0, CAST(variance_pln AS DOUBLE) / CAST(planned AS DOUBLE), NULL) AS variance_share,
    sum(variance_pln) OVER (PARTITION BY account_code, posting_year ORDER BY posting_month_num) AS variance_ytd,
    CASE WHEN planned IS NULL THEN 'unbudgeted' WHEN variance_pln > 0 THEN 'over' ELSE 'within' END AS status
FROM months
