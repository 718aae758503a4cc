SELECT
    *,
    debit_account AS supplier_account,
    list_append(regexp_split_to_array(upper(description), '[\s\pZ,;]'), upper(trim(invoice_number, ' '))) AS quoted
FROM ${journal_lines}
WHERE document_type = 'WB' AND starts_with(debit_account, '210')
