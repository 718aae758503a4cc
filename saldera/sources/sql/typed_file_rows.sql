-- The typed rows of a relation named `cells` that has a `file_id`.
SELECT
    file_id, document_number, document_type, document_date_raw, posting_date_raw, debit_account, credit_account,
    amount_original_raw, currency, amount_pln_raw, exchange_rate_raw, description, counterparty_name,
    counterparty_nip, invoice_number, accounting_period, entered_by, entered_at_raw
FROM ${typed_cells}
