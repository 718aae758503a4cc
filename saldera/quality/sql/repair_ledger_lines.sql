WITH options AS (
    SELECT
        *,
        if(currency = 'PLN', amount_original_raw, NULL) AS original,
        CASE WHEN currency <> 'PLN' AND exchange_rate_raw > 0 THEN
            TRY_CAST(round(CAST(amount_original_raw AS DECIMAL(20, 4)) * exchange_rate_raw, 2) AS DECIMAL(18, 4))
        END AS converted,
        min(posting_date_raw) FILTER (document_number <> '') OVER (PARTITION BY document_number) AS earliest
    FROM raw_ledger
)
SELECT
    document_number,
    debit_account,
    credit_account,
    coalesce(amount_pln_raw, original, converted) AS amount_pln,
    CASE
        WHEN amount_pln_raw IS NOT NULL THEN 'given'
        WHEN original IS NOT NULL THEN 'original'
        WHEN converted IS NOT NULL THEN 'converted'
        ELSE 'none'
    END AS amount_source,
    CAST(coalesce(posting_date_raw, earliest, document_date_raw) AS DATE) AS posting_date,
    CASE
        WHEN posting_date_raw IS NOT NULL THEN 'given'
        WHEN earliest IS NOT NULL THEN 'same_document'
        WHEN document_date_raw IS NOT NULL THEN 'document_date'
        ELSE 'none'
    END AS date_source
FROM options
WHERE amount_pln_raw IS NULL OR posting_date_raw IS NULL
