-- Each journal line once for each side that has an account.
SELECT *, debit_account AS account, 1 AS direction, amount_pln AS debit, 0 AS credit
FROM ${journal_lines}
WHERE debit_account <> ''
UNION ALL
SELECT *, credit_account, -1, 0, amount_pln
FROM ${journal_lines}
WHERE credit_account <> ''
