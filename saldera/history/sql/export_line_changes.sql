WITH compared AS (
    FROM ${sent_lines}
    WINDOW same AS (PARTITION BY document_number)
    QUALIFY min(source_export) OVER same = 0
        AND max(source_export) OVER same > 0
        AND source_export IN (0, max(source_export) OVER same)
)
SELECT
    document_number,
    CAST(posting_date_raw AS DATE) AS posting_date,
    debit_account,
    credit_account,
    amount_pln_raw AS amount_pln,
    if(sum(if(source_export > 0, 1, -1)) > 0, 'added', 'removed') AS change,
    count(*) FILTER (source_export = 0) AS copies_before,
    count(*) FILTER (source_export > 0) AS copies_after
FROM compared
GROUP BY ALL
HAVING copies_before <> copies_after
