WITH RECURSIVE carried AS (
    SELECT DISTINCT account, if(trim(counterparty_nip, ' ') = '', NULL, counterparty_nip) AS tax_id
    FROM (SELECT unnest([debit_account, credit_account]) AS account, counterparty_nip FROM raw_ledger)
    WHERE regexp_matches(account, '^(200-KLIENT-|210-DOSTAWCA-)')
),
links AS (
    SELECT a.account AS member, b.account AS linked
    FROM carried a
    JOIN carried b USING (tax_id)
),
reached AS (
    SELECT account, account AS member
    FROM carried
    UNION
    SELECT account, linked
    FROM reached
    JOIN links USING (member)
)
SELECT
    reached.account,
    min(member) AS group_account,
    count(DISTINCT member) AS account_count,
    count(DISTINCT tax_id) AS tax_id_count
FROM reached
JOIN carried ON carried.account = member
GROUP BY 1
