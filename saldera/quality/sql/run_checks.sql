WITH nulls AS (
    SELECT 'stage_ledger' AS target, *
    FROM (
        SELECT count(*) - count(
            COLUMNS(
                [
                    'document_number', 'document_category', 'posting_date', 'amount_pln', 'currency', 'is_correction',
                    'debit_account', 'credit_account'
                ]
            )
        )
        FROM ${stage_ledger}
    )
    UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pl_by_period', *
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM ${pl_by_period})
    UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts_payable', 'document_number', count(*) - count(document_number)
    FROM ${accounts_payable}
    UNION ALL
    SELECT 'vat_summary', *
    FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE vat_category)) FROM ${vat_summary})
    UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
),
restricted (target, column_name) AS (
    VALUES
        ('stage_ledger', 'document_category'),
        ('stage_ledger', 'currency'),
        ('stage_ledger', 'is_correction'),
        ('accounts_payable', 'payment_status'),
        ('vat_summary', 'vat_category')
),
results AS (
    SELECT target, 'not_null' AS check_name, column_name, failures
    FROM nulls
    UNION ALL
    SELECT target, 'accepted_values', column_name, count(bad_value)
    FROM restricted
    LEFT JOIN ${check_accepted_values} USING (target, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'stage_ledger', 'double_entry', '', count(*)
    FROM ${check_double_entry}
    UNION ALL
    SELECT 'vat_summary', 'vat_bounds', '', count(*)
    FROM ${check_vat_bounds}
)
SELECT *, failures = 0 AS passed
FROM results
