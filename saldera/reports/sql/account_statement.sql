WITH entries AS (
    SELECT account, posting_date, document_number, sum(debit) AS debit, sum(credit) AS credit
    FROM ${account_sides}
    WHERE posting_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    account,
    posting_date,
    document_number,
    row_number() OVER in_order AS entry_no,
    debit,
    credit,
    sum(debit - credit) OVER in_order AS balance
FROM entries
WINDOW in_order AS (PARTITION BY account ORDER BY posting_date, document_number)
