WITH staged AS ${stage_ledger},
offending (target, column_name, bad_value) AS (
    SELECT 'stage_ledger', 'document_category', document_category
    FROM staged
    WHERE document_category NOT IN (
        'purchase_invoice', 'sales_invoice', 'bank_statement', 'journal_entry', 'credit_note', 'other'
    )
    UNION ALL
    SELECT 'stage_ledger', 'currency', currency
    FROM staged
    WHERE currency NOT IN ('PLN', 'EUR', 'USD', 'GBP', 'CHF')
    UNION ALL
    SELECT 'stage_ledger', 'is_correction', CAST(is_correction AS TEXT)
    FROM staged
    WHERE is_correction NOT IN (true, false)
    UNION ALL
    SELECT 'accounts_payable', 'payment_status', payment_status
    FROM ${accounts_payable}
    WHERE payment_status NOT IN ('paid', 'outstanding')
    UNION ALL
    SELECT 'vat_summary', 'vat_category', vat_category
    FROM ${vat_summary}
    WHERE vat_category NOT IN ('input', 'output', 'output_exp_0_pct')
)
SELECT *, count(*) AS row_count
FROM offending
GROUP BY ALL
