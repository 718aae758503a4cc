-- Every raw row with its category, dates and parent accounts.
SELECT
    * EXCLUDE (document_date_raw, posting_date_raw) RENAME (
        amount_original_raw AS amount_original,
        amount_pln_raw AS amount_pln,
        exchange_rate_raw AS exchange_rate,
        entered_at_raw AS entered_at
    ),
    coalesce(
        -- The reporting category of each document type.
        MAP {
            'FV': 'purchase_invoice',
            'FS': 'sales_invoice',
            'WB': 'bank_statement',
            'PK': 'journal_entry',
            'NK': 'credit_note'
        }[document_type],
        'other'
    ) AS document_category,
    coalesce(document_type = 'NK' OR amount_pln_raw < 0, false) AS is_correction,
    CAST(document_date_raw AS DATE) AS document_date,
    CAST(posting_date_raw AS DATE) AS posting_date,
    CAST(year(posting_date_raw) AS INT) AS posting_year,
    CAST(month(posting_date_raw) AS INT) AS posting_month_num,
    regexp_extract_all(debit_account, '(?s)^[^-]*(?:-[012]?(?:-.*)?)?$')
        .list_concat(
            regexp_extract_all(debit_account, '^([^-]*)-(?:KLIENT|DOSTAWCA|ZUS|US)(?:-|$)', 1)
        )[1] AS debit_account_parent,
    regexp_extract_all(credit_account, '(?s)^[^-]*(?:-[012]?(?:-.*)?)?$')
        .list_concat(
            regexp_extract_all(credit_account, '^([^-]*)-(?:KLIENT|DOSTAWCA|ZUS|US)(?:-|$)', 1)
        )[1] AS credit_account_parent,
    debit_account[:1] AS debit_group,
    credit_account[:1] AS credit_group,
    currency = 'PLN' AS is_in_pln
FROM raw_ledger
