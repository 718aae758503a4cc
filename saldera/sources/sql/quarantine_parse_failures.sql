WITH converted AS (
    SELECT
        *,
        unnest(['data_dok', 'data_ks', 'data_wpisu', 'kwota', 'kwota_pln', 'kurs']) AS column_name,
        unnest([data_dok, data_ks, data_wpisu, kwota, kwota_pln, kurs]) AS cell,
        unnest(
            [
                document_date_raw IS NULL,
                posting_date_raw IS NULL,
                entered_at_raw IS NULL,
                amount_original_raw IS NULL,
                amount_pln_raw IS NULL,
                exchange_rate_raw IS NULL
            ]
        ) AS failed
    FROM ${typed_export}
)
SELECT
    row_id,
    column_name,
    export_no,
    document_number,
    coalesce(cell, '') AS raw_value,
    if(trim(raw_value, ' ') = '', 'blank', 'unreadable') AS reason,
    amount_pln_raw IS NULL AS line_dropped
FROM converted
WHERE failed
