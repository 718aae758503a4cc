WITH ids AS (
    SELECT
        counterparty_nip,
        upper(counterparty_nip).regexp_replace('[^A-Z0-9]', '', 'g').regexp_replace('^PL', '') AS normal_id,
        count(*) AS line_count,
        sum(amount_pln) AS total_pln
    FROM ${journal_lines}
    GROUP BY 1
)
SELECT
    counterparty_nip,
    normal_id,
    CASE
        WHEN normal_id = '' THEN 'blank'
        WHEN normal_id SIMILAR TO '[A-Z]{2,3}[0-9]{8,12}' THEN 'foreign'
        WHEN normal_id NOT SIMILAR TO '[0-9]{10}' THEN 'malformed'
        WHEN list_sum(
            list_transform([6, 5, 7, 2, 3, 4, 5, 6, 7], lambda weight, i: weight * TRY_CAST(normal_id[i] AS INT))
        ) % 11 = TRY_CAST(normal_id[10] AS INT)
            THEN 'valid'
        ELSE 'bad_check_digit'
    END AS status,
    line_count,
    total_pln
FROM ids
