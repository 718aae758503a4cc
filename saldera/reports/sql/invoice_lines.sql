SELECT *, credit_account AS supplier_account, upper(trim(invoice_number, ' ')) AS invoice_ref
FROM ${journal_lines}
WHERE document_type = 'FV' AND starts_with(credit_account, '210')
