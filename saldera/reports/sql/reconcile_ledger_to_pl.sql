WITH lines AS (
    SELECT
        *,
        (SELECT list(account_category) FROM chart_of_accounts WHERE account_code = debit_account_parent) AS listed
    FROM ${classified_lines}
)
SELECT
    posting_year,
    posting_month_num,
    CASE
        WHEN amount_pln IS NULL THEN 'no_amount'
        WHEN document_type NOT IN ('FV', 'FS', 'WB', 'NK') THEN 'other_type'
        WHEN '1' IN (debit_group, credit_group) THEN 'cash'
        WHEN debit_account_parent IS NULL THEN 'no_parent'
        WHEN listed IS NULL THEN 'not_in_chart'
        WHEN len(listed) > 1 THEN 'repeated_code'
        WHEN listed[1] IN ('revenue', 'cost') THEN listed[1]
        ELSE 'other_category'
    END AS outcome,
    count(*) AS line_count,
    coalesce(sum(amount_pln), 0) AS total_pln
FROM lines
GROUP BY ALL
