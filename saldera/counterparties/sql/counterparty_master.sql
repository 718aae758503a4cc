WITH lines AS (
    SELECT
        *,
        nullif(trim(regexp_replace(counterparty_name, ' +', ' ', 'g'), ' '), '') AS spelling,
        count(spelling) OVER (PARTITION BY counterparty_nip, spelling) AS uses
    FROM ${classified_lines}
    WHERE counterparty_nip <> ''
)
SELECT
    counterparty_nip,
    first(spelling ORDER BY uses DESC, spelling) AS counterparty_name,
    count(DISTINCT spelling) AS name_variants,
    bool_or('210' IN (debit_account[:3], credit_account[:3])) AS is_supplier,
    bool_or('200' IN (debit_account[:3], credit_account[:3])) AS is_customer,
    min(posting_date) AS first_posting,
    max(posting_date) AS last_posting,
    count(*) AS line_count
FROM lines
GROUP BY 1
