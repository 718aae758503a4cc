WITH bookings AS (
    SELECT
        supplier_account,
        regexp_replace(upper(invoice_number), '[^\pL\pN]', '', 'g') AS invoice_key,
        document_number,
        min(posting_date) AS posting_date,
        sum(amount_pln) AS booked_pln
    FROM ${invoice_lines}
    GROUP BY ALL
    HAVING booked_pln > 0
)
SELECT
    *,
    first_value(document_number) OVER in_order AS original_document,
    booked_pln = first_value(booked_pln) OVER in_order AS same_amount
FROM bookings
WHERE invoice_key <> ''
WINDOW in_order AS (PARTITION BY supplier_account, invoice_key ORDER BY posting_date NULLS LAST, document_number)
QUALIFY row_number() OVER in_order > 1
