-- The size of staging and of each main report, and the sum that ties it to the books.
SELECT 'stage_ledger' AS model, count(*) AS row_count, sum(amount_pln) AS control_total
FROM ${stage_ledger}
UNION ALL
SELECT 'pl_by_period', count(*), CAST(sum(revenue_minus_cost) AS DECIMAL(28, 4))
FROM ${pl_by_period}
UNION ALL
SELECT 'accounts_payable', count(*), sum(invoice_amount_pln)
FROM ${accounts_payable}
UNION ALL
SELECT 'vat_summary', count(*), sum(total_vat)
FROM ${vat_summary}
