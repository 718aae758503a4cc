SELECT
    posting_year,
    posting_month_num,
    normal_id,
    sum(amount_pln) AS net_sales,
    count(DISTINCT document_number) AS document_count,
    status AS id_status
FROM ${dated_lines}
JOIN ${check_tax_ids} USING (counterparty_nip)
WHERE document_type IN ('FS', 'NK') AND credit_account = '222-0' AND debit_group = '7'
GROUP BY ALL
