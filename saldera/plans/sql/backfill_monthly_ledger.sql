SELECT
    coalesce(label, 'undated') AS posting_month,
    count(*) AS line_count,
    count(DISTINCT document_number) AS document_count,
    sum(amount_pln) AS total_pln,
    CASE
        WHEN label = max(label) OVER () THEN 3
        WHEN label < '2024-01' THEN 1
        ELSE 2
    END AS written_in_run
FROM (SELECT *, strftime(posting_date, '%Y-%m') AS label FROM ${stage_ledger})
GROUP BY label
