WITH cells AS (
    SELECT *, unnest([false, true]) AS month_first
    FROM ledger_export
),
readings AS (
    SELECT
        row_id,
        accounting_period,
        amount_pln_raw,
        max(strftime(posting_date_raw, '%Y-%m')) FILTER (NOT month_first) AS by_day,
        max(strftime(posting_date_raw, '%Y-%m')) FILTER (month_first) AS by_month
    FROM ${typed_cells}
    GROUP BY ALL
)
SELECT
    accounting_period,
    count(*) AS line_count,
    count(*) FILTER (by_day = accounting_period) AS day_first_matches,
    count(*) FILTER (by_month = accounting_period) AS month_first_matches,
    count(*) FILTER (by_day <> by_month) AS moved_lines,
    coalesce(sum(amount_pln_raw) FILTER (by_day <> by_month), 0) AS moved_amount
FROM readings
GROUP BY ALL
