SELECT
    posting_year,
    posting_quarter,
    posting_month_num,
    account_category,
    account_code,
    sum(amount_pln) AS total_pln,
    count(*) AS line_count,
    count(DISTINCT document_number) AS document_count
FROM (SELECT *, CAST(quarter(posting_date) AS INT) AS posting_quarter FROM ${pl_lines})
WHERE posting_date IS NOT NULL AND account_category IN ('revenue', 'cost')
GROUP BY
    ROLLUP (posting_year, posting_quarter, posting_month_num),
    account_category,
    ROLLUP (account_code)
