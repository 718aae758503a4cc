SELECT DISTINCT
    file_id,
    document_type,
    count(*) OVER (PARTITION BY file_id, document_type) AS type_rows,
    true AS file_loaded,
    count(*) OVER in_file AS rows_read,
    count(*) FILTER (amount_pln_raw IS NULL) OVER in_file AS numeric_errors,
    count(*) FILTER (document_date_raw IS NULL) OVER in_file AS document_date_errors,
    count(*) FILTER (posting_date_raw IS NULL) OVER in_file AS posting_date_errors,
    count(*) FILTER (entered_at_raw IS NULL) OVER in_file AS entered_at_errors
FROM ${loaded_rows}
WINDOW in_file AS (PARTITION BY file_id)
UNION ALL
SELECT file_id, NULL, 0, false, 0, 0, 0, 0, 0
FROM ${validate_export_files}
WHERE status = 'header_only'
