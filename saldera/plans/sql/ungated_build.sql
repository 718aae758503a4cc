-- How each table would fare if all four were built whatever the checks say.
WITH sizes (target, stored_rows) AS (
    SELECT 'stage_ledger', count(*)
    FROM ${stage_ledger}
    UNION ALL
    SELECT 'pl_by_period', count(*)
    FROM ${pl_by_period}
    UNION ALL
    SELECT 'accounts_payable', count(*)
    FROM ${accounts_payable}
    UNION ALL
    SELECT 'vat_summary', count(*)
    FROM ${vat_summary}
)
SELECT
    target AS model,
    if(bool_and(passed), 'passed', 'failed') AS status,
    CAST(count(*) FILTER (NOT passed) AS INT) AS failed_checks,
    stored_rows
FROM sizes
JOIN ${run_checks} USING (target)
GROUP BY ALL
