SELECT
    posting_month_num,
    sum(vat_in) AS total_input_vat,
    sum(vat_out) AS total_output_vat,
    abs(sum(vat_in) - sum(vat_out)) AS out_of_bounds
FROM ${vat_lines}
GROUP BY ALL
HAVING out_of_bounds > 20000
