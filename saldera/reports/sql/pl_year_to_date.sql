WITH lines AS (
    SELECT *, posting_year * 12 + posting_month_num - 1 AS m
    FROM ${pl_lines}
),
months AS (
    SELECT
        m,
        coalesce(sum(earned), 0) AS revenue,
        coalesce(sum(spent), 0) AS cost,
        revenue - cost AS profit
    FROM (SELECT unnest(generate_series(min(m), max(m))) AS m FROM lines)
    LEFT JOIN lines USING (m)
    GROUP BY m
)
SELECT
    CAST(m // 12 AS INT) AS posting_year,
    CAST(m % 12 + 1 AS INT) AS posting_month_num,
    revenue,
    cost,
    profit,
    (SELECT sum(profit) FROM months o WHERE o.m <= this.m AND o.m // 12 = this.m // 12) AS profit_ytd,
    (SELECT sum(profit) FROM months o WHERE o.m BETWEEN this.m - 11 AND this.m) AS profit_12m,
    (SELECT profit FROM months o WHERE o.m = this.m - 12) AS profit_prior_year
FROM months this
