-- The staged rows that profit and loss looks at, with what each adds to revenue and to cost.
SELECT
    *,
    if(account_category = 'revenue', amount_pln, 0) AS earned,
    if(account_category = 'cost', amount_pln, 0) AS spent
FROM ${stage_ledger}
WHERE document_category NOT IN ('journal_entry', 'other') AND '1' NOT IN (debit_group, credit_group)
