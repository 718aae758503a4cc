SELECT
    unnest(
        list_filter(
            [
                if(document_number IS NULL, 'document_number', NULL),
                if(document_category IS NULL, 'document_category', NULL),
                if(posting_date IS NULL, 'posting_date', NULL),
                if(amount_pln IS NULL, 'amount_pln', NULL),
                if(currency IS NULL, 'currency', NULL),
                if(is_correction IS NULL, 'is_correction', NULL),
                if(debit_account IS NULL, 'debit_account', NULL),
                if(credit_account IS NULL, 'credit_account', NULL)
            ],
            lambda name: name IS NOT NULL
        )
    ) AS column_name,
    document_number,
    document_category,
    document_date,
    debit_account,
    credit_account,
    amount_pln,
    accounting_period,
    entered_by
FROM ${stage_ledger}
