SELECT *, count(*) AS copies
FROM raw_ledger
GROUP BY ALL
