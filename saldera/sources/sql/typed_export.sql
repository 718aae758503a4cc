-- The cells of `ledger_export` next to their typed values.
WITH cells AS (
    SELECT *, false AS month_first
    FROM ledger_export
)
FROM ${typed_cells}
