-- Rebuilds the ledger as it stood just before and just after each export.
WITH sent AS MATERIALIZED ${sent_lines},
moments AS (
    SELECT DISTINCT export_no, unnest([false, true]) AS is_after
    FROM ledger_export
),
states AS MATERIALIZED (
    FROM sent
    JOIN moments ON source_export < export_no + CAST(is_after AS INT)
    QUALIFY source_export = max(source_export) OVER (PARTITION BY export_no, is_after, document_number)
),
lines AS (
    WITH raw_ledger AS (FROM states)
    SELECT
        *,
        if(account_category = 'revenue', amount_pln, 0) AS earned,
        if(account_category = 'cost', amount_pln, 0) AS spent
    FROM ${dated_lines}
    JOIN chart_of_accounts ON account_code = debit_account_parent
    WHERE document_type IN ('FV', 'FS', 'WB', 'NK') AND '1' NOT IN (debit_group, credit_group)
)
SELECT
    export_no,
    posting_year,
    posting_month_num,
    sum(if(is_after, earned, 0)) AS revenue,
    sum(if(is_after, spent, 0)) AS cost,
    sum(if(is_after, earned, -earned)) AS revenue_change,
    sum(if(is_after, spent, -spent)) AS cost_change
FROM lines
GROUP BY ALL
HAVING revenue_change <> 0 OR cost_change <> 0
