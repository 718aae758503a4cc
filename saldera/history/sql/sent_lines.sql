-- The raw ledger as export 0, and the numbered lines of all later exports.
SELECT *, 0 AS source_export
FROM raw_ledger
UNION ALL
SELECT * EXCLUDE (row_id, export_no), export_no
FROM ${parse_export_cells}
WHERE document_number <> ''
