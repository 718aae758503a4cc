SELECT
    document_number,
    posting_date,
    vat_category,
    max(invoice_number) AS invoice_number,
    max(counterparty_nip) AS counterparty_nip,
    bool_or(is_correction) AS is_correction,
    sum(amount_pln) AS vat_amount,
    count(*) AS line_count
FROM ${vat_lines}
GROUP BY ALL
