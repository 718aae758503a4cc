WITH lines AS (
    SELECT
        *,
        (
            SELECT edit_id
            FROM chart_edits
            WHERE account_code = debit_account_parent AND valid_from <= posting_date
            ORDER BY valid_from DESC, edit_id DESC
            LIMIT 1
        ) AS governing
    FROM ${dated_lines}
    WHERE document_type IN ('FV', 'FS', 'WB', 'NK') AND '1' NOT IN (debit_group, credit_group)
),
categorised AS (
    SELECT lines.*, account_category
    FROM lines
    JOIN chart_edits ON edit_id = governing
    UNION ALL
    SELECT lines.*, account_category
    FROM lines
    LEFT JOIN chart_of_accounts ON account_code = debit_account_parent
    WHERE governing IS NULL
)
SELECT
    posting_year,
    posting_month_num,
    sum(if(account_category = 'revenue', amount_pln, 0)) AS revenue,
    sum(if(account_category = 'cost', amount_pln, 0)) AS cost,
    count(governing) AS edited_lines
FROM categorised
GROUP BY ALL
