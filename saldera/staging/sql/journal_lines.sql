SELECT *
FROM ${classified_lines}
WHERE amount_pln IS NOT NULL
