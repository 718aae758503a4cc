SELECT
    posting_year,
    posting_month_num,
    document_category,
    count(*) AS line_count,
    count(DISTINCT document_number) AS document_count,
    sum(amount_pln) AS total_pln,
    count(*) FILTER (is_correction) AS correction_lines,
    sum(if(is_correction, amount_pln, 0)) AS correction_pln,
    count(*) FILTER (currency <> 'PLN') AS foreign_lines
FROM ${journal_lines}
GROUP BY ALL
