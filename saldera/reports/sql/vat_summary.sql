SELECT posting_month_num, vat_category, sum(amount_pln) AS total_vat, count(*) AS document_count
FROM ${vat_lines}
GROUP BY ALL
