SELECT
    posting_date,
    document_category,
    debit_account_parent,
    credit_account_parent,
    currency,
    count(*) AS line_count,
    sum(amount_pln) AS amount_pln,
    sum(amount_original) AS amount_original
FROM ${journal_lines}
GROUP BY ALL
