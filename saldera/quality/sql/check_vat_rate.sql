WITH lines AS (
    SELECT
        *,
        if(
            document_type = 'FV', debit_account = '223-1', debit_account = '222-1' AND credit_account <> '222-0'
        ) AS is_vat,
        if(document_type = 'FV', NOT starts_with(debit_account, '22'), credit_account = '222-1') AS is_net
    FROM ${journal_lines}
    WHERE document_type IN ('FV', 'FS', 'NK')
)
SELECT
    document_number,
    document_type,
    sum(if(is_net, amount_pln, 0)) AS net_amount,
    sum(if(is_vat, amount_pln, 0)) AS vat_amount,
    round(net_amount * 0.23, 2) AS expected_vat
FROM lines
GROUP BY 1, 2
HAVING bool_or(is_vat) AND abs(vat_amount - expected_vat) > 0.05
