SELECT *
FROM ${journal_lines}
WHERE posting_date IS NOT NULL
