SELECT
    posting_month_num,
    account_category,
    round(sum(amount_pln), 2) AS total_pln,
    count(*) AS document_count
FROM ${pl_lines}
GROUP BY ALL
