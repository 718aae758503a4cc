-- Types a relation named `cells`. Its column `month_first` says whether to try the month before the day.
SELECT
    * EXCLUDE (moments, numbers),
    coalesce(nr_dok, '') AS document_number,
    coalesce(typ_dok, '') AS document_type,
    moments[1] AS document_date_raw,
    moments[2] AS posting_date_raw,
    coalesce(konto_wn, '') AS debit_account,
    coalesce(konto_ma, '') AS credit_account,
    TRY_CAST(numbers[1] AS DECIMAL(18, 4)) AS amount_original_raw,
    coalesce(waluta, '') AS currency,
    TRY_CAST(numbers[2] AS DECIMAL(18, 4)) AS amount_pln_raw,
    TRY_CAST(numbers[3] AS DECIMAL(18, 6)) AS exchange_rate_raw,
    coalesce(opis, '') AS description,
    coalesce(podmiot, '') AS counterparty_name,
    regexp_replace(coalesce(nip, ''), '[^\pL\pN_\s\pZ]', '', 'g') AS counterparty_nip,
    coalesce(nr_faktury, '') AS invoice_number,
    coalesce(okres_ks, '') AS accounting_period,
    coalesce(uzytkownik, '') AS entered_by,
    moments[3] AS entered_at_raw
FROM (
    SELECT
        *,
        list_transform(
            [data_dok, data_ks, data_wpisu],
            lambda cell: CASE
                WHEN contains(cell, '0000') THEN NULL
                WHEN cell SIMILAR TO ' *\d{4}-\d\d-\d\d( ([01]?\d|2[0-3])(:[0-5]\d){1,2})? *'
                    THEN try_strptime(trim(cell), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
                WHEN cell SIMILAR TO ' *\d\d?(\.\d\d?\.|/\d\d?/)\d{4}( ([01]?\d|2[0-3])(:[0-5]\d){1,2})? *'
                    THEN coalesce(
                        try_strptime(
                            if(month_first, replace(trim(cell), '/', '.'), NULL),
                            ['%m.%d.%Y', '%m.%d.%Y %H:%M', '%m.%d.%Y %H:%M:%S']
                        ),
                        try_strptime(
                            replace(trim(cell), '/', '.'), ['%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S']
                        )
                    )
            END
        ) AS moments,
        list_transform(
            [kwota, kwota_pln, kurs],
            lambda cell: replace(
                regexp_extract(replace(cell, '.', ''), '^ *([+-]?(\d+,?\d*|,\d+)([eE][+-]?\d+)?) *$', 1), ',', '.'
            )
        ) AS numbers
    FROM cells
)
