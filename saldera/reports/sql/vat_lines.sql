-- The VAT lines, with their category and what each adds to input and to output VAT.
SELECT
    *,
    if(credit_account = '222-0', 'output_exp_0_pct', if(debit_account = '223-1', 'input', 'output')) AS vat_category,
    if(vat_category = 'input', amount_pln, 0) AS vat_in,
    if(vat_category = 'input', 0, amount_pln) AS vat_out
FROM ${journal_lines}
WHERE debit_account IN ('222-1', '223-1')
