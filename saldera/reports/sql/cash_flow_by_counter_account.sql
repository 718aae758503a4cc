SELECT
    posting_year,
    posting_month_num,
    string_split(if(debit_group = '1', credit_account, debit_account), '-')[1] AS counter_account,
    sum(if(debit_group = '1', amount_pln, 0)) AS inflow,
    sum(if(credit_group = '1', amount_pln, 0)) AS outflow,
    inflow - outflow AS net_flow,
    count(*) AS line_count
FROM ${dated_lines}
WHERE (debit_group = '1') <> (credit_group = '1')
GROUP BY 1, 2, 3
