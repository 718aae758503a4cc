WITH RECURSIVE lines AS (
    SELECT *, posting_year * 12 + posting_month_num - 1 AS m
    FROM ${vat_lines}
),
months AS (
    SELECT m, coalesce(sum(vat_in), 0) AS input_vat, coalesce(sum(vat_out), 0) AS output_vat
    FROM (SELECT unnest(generate_series(min(m), max(m))) AS m FROM lines)
    LEFT JOIN lines USING (m)
    GROUP BY m
),
carried AS (
    SELECT min(m) AS m, CAST(0 AS DECIMAL(38, 4)) AS carried_in
    FROM months
    UNION ALL
    SELECT m + 1, greatest(carried_in + input_vat - output_vat, 0)
    FROM carried
    JOIN months USING (m)
)
SELECT
    CAST(m // 12 AS INT) AS posting_year,
    CAST(m % 12 + 1 AS INT) AS posting_month_num,
    input_vat,
    output_vat,
    carried_in,
    greatest(output_vat - input_vat - carried_in, 0) AS vat_payable,
    greatest(carried_in + input_vat - output_vat, 0) AS carried_out
FROM months
JOIN carried USING (m)
