WITH counted AS (
    SELECT export_no, column_name, nullif(cell, '') AS filled, count(*) AS n
    FROM ledger_export
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, export_no))))
    GROUP BY ALL
)
SELECT
    export_no,
    column_name,
    CAST(sum(n) AS BIGINT) AS row_count,
    max(if(filled IS NULL, n, 0)) AS blank_count,
    count(filled) AS distinct_count,
    CAST(coalesce(max(length(filled)), 0) AS INT) AS max_length,
    first(filled ORDER BY filled IS NULL, n DESC, filled) AS top_value,
    max(if(filled IS NULL, 0, n)) AS top_count
FROM counted
GROUP BY 1, 2
