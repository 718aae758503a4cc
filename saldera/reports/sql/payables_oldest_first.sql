WITH items AS (
    SELECT
        *,
        sum(abs(net)) OVER (PARTITION BY supplier_account, sign(net) ORDER BY posting_date, document_number) AS upto,
        upto - abs(net) AS since
    FROM ${supplier_documents}
)
SELECT
    supplier_account,
    c.posting_date AS charge_date,
    c.document_number AS charge_document,
    s.posting_date AS settlement_date,
    s.document_number AS settlement_document,
    least(c.upto, s.upto) - greatest(c.since, s.since) AS allocated,
    CAST(s.posting_date - c.posting_date AS INT) AS days_to_settle
FROM items c
JOIN items s USING (supplier_account)
WHERE c.net > 0 AND s.net < 0 AND allocated > 0
