WITH deliveries AS (
    SELECT
        document_number,
        source_export,
        count(*) AS line_count,
        coalesce(sum(amount_pln_raw), 0) AS total_pln,
        list_sort(list(struct_pack(posting_date_raw, debit_account, credit_account, amount_pln_raw))) AS postings
    FROM ${sent_lines}
    WHERE document_number <> ''
    GROUP BY 1, 2
),
changed AS (
    FROM deliveries
    QUALIFY postings IS DISTINCT FROM lag(postings) OVER (PARTITION BY document_number ORDER BY source_export)
)
SELECT
    document_number,
    CAST(row_number() OVER in_order AS INT) AS version_no,
    source_export AS from_export,
    lead(source_export) OVER in_order AS to_export,
    line_count,
    total_pln
FROM changed
WINDOW in_order AS (PARTITION BY document_number ORDER BY source_export)
