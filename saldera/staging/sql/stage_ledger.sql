SELECT
    document_number, document_category, is_correction, document_date, posting_date, posting_year, posting_month_num,
    debit_account, credit_account, debit_account_parent, credit_account_parent, debit_group, credit_group,
    amount_original, currency, is_in_pln, amount_pln, exchange_rate, description, counterparty_name, counterparty_nip,
    invoice_number, accounting_period, entered_by, entered_at, chart.*
FROM ${journal_lines}
LEFT JOIN chart_of_accounts AS chart ON account_code = debit_account_parent
