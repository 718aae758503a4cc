-- Each file's header: its width and the position of every expected name, null if absent.
SELECT
    file_id,
    len(fields) AS width,
    list_transform(expected, lambda name: list_position(names, name)) AS positions
FROM (
    SELECT
        *,
        ${export_headers} AS expected,
        list_transform(fields[:17], lambda name: regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS names
    FROM ${split_records}
    WHERE is_header
)
