WITH files AS (
    SELECT
        file_id,
        file_name,
        CAST(coalesce(width, 0) AS INT) AS header_fields,
        CAST(17 - coalesce(list_count(positions), 0) AS INT) AS missing_names,
        (
            SELECT greatest(count(*) - 1, 0)
            FROM export_records r
            WHERE r.file_id = f.file_id AND record_text <> ''
        ) AS data_rows
    FROM export_files f
    LEFT JOIN ${file_headers} USING (file_id)
)
SELECT
    file_id,
    file_name,
    CASE
        WHEN header_fields = 0 THEN 'empty'
        WHEN header_fields < 17 THEN 'too_few_columns'
        WHEN missing_names > 0 THEN 'wrong_names'
        WHEN data_rows = 0 THEN 'header_only'
        ELSE 'ok'
    END AS status,
    header_fields,
    missing_names,
    data_rows
FROM files
