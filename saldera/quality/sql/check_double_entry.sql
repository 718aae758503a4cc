SELECT
    document_number,
    sum(if(debit_account = '', 0, amount_pln)) AS total_debit,
    sum(if(credit_account = '', 0, amount_pln)) AS total_credit
FROM ${stage_ledger}
GROUP BY ALL
HAVING total_debit - total_credit NOT BETWEEN -0.01 AND 0.01
