WITH lines AS (
    SELECT
        entered_by,
        CAST(regexp_extract(CAST(amount_pln AS TEXT), '[1-9]') AS INT) AS first_digit,
        unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS digit
    FROM ${journal_lines}
    WHERE amount_pln <> 0
)
SELECT
    entered_by,
    digit,
    count(*) FILTER (first_digit = digit) AS line_count,
    line_count / count(*) AS observed_share,
    log10(1 + 1 / digit) AS expected_share,
    (observed_share - expected_share) / sqrt(expected_share * (1 - expected_share) / count(*)) AS z_score
FROM lines
GROUP BY 1, 2
