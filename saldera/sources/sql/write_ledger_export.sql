WITH lines AS (
    SELECT
        *,
        list_transform(
            [amount_original_raw::TEXT, amount_pln_raw::TEXT, exchange_rate_raw::TEXT],
            lambda digits: digits.rtrim('0').rtrim('.').replace('.', ',')
        ) AS numbers
    FROM raw_ledger
)
SELECT
    document_number,
    array_to_string(
        list_transform(
            [
                document_number,
                document_type,
                strftime(document_date_raw, '%d.%m.%Y'),
                strftime(posting_date_raw, '%d.%m.%Y'),
                debit_account,
                credit_account,
                numbers[1],
                currency,
                numbers[2],
                numbers[3],
                description,
                counterparty_name,
                counterparty_nip,
                invoice_number,
                accounting_period,
                entered_by,
                strftime(entered_at_raw, '%d.%m.%Y %H:%M')
            ],
            lambda field: if(
                regexp_matches(field, '[;"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, '')
            )
        ),
        ';'
    ) AS record_text
FROM lines
