-- The non-empty records of the listed files, with their unquoted fields.
SELECT
    *,
    record_no = min(record_no) OVER (PARTITION BY file_id) AS is_header,
    list_transform(
        regexp_extract_all(
            if(is_header, regexp_replace(record_text, '^\x{FEFF}', ''), record_text) || ';',
            '("(?:[^"]|"")*"|[^;]*);',
            1
        ),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM export_records
SEMI JOIN export_files USING (file_id)
WHERE record_text <> ''
