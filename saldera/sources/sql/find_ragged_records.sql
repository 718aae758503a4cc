SELECT
    file_id,
    record_no,
    if(len(fields) < header_fields, 'short', 'long') AS problem,
    CAST(len(fields) AS INT) AS field_count,
    header_fields,
    record_text
FROM ${split_records}
JOIN ${validate_export_files} USING (file_id)
WHERE status = 'ok' AND len(fields) <> header_fields
