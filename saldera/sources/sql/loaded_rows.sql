-- What loading all acceptable files gives.
WITH cells AS (
    SELECT *, false AS month_first
    FROM ${file_cells}
)
FROM ${typed_file_rows}
