WITH lines AS (
    SELECT
        *,
        isodow(entered_at) > 5 AS weekend,
        hour(entered_at) < 6 OR hour(entered_at) >= 22 AS night,
        CAST(entered_at AS DATE) - posting_date > 30 AS late,
        entered_at IS NULL AS untimed,
        accounting_period <> strftime(posting_date, '%Y-%m') AS misfiled,
        document_type = 'PK' AND amount_pln <> 0 AND amount_pln % 1000 = 0 AS is_round
    FROM ${dated_lines}
)
SELECT
    entered_by,
    posting_year,
    posting_month_num,
    count(*) AS line_count,
    count(*) FILTER (weekend) AS weekend_lines,
    count(*) FILTER (night) AS night_lines,
    count(*) FILTER (late) AS late_lines,
    count(*) FILTER (untimed) AS untimed_lines,
    count(*) FILTER (misfiled) AS wrong_period_lines,
    count(*) FILTER (is_round) AS round_lines,
    count(*) FILTER (weekend OR night OR late OR untimed OR misfiled OR is_round) AS flagged_lines
FROM lines
GROUP BY ALL
