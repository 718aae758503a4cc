WITH RECURSIVE transfers AS (
    SELECT
        posting_year AS y,
        posting_month_num AS m,
        credit_account AS src,
        debit_account AS dst,
        sum(amount_pln) AS amount
    FROM ${dated_lines}
    WHERE document_type = 'PK'
        AND amount_pln > 0
        AND debit_account NOT IN ('', credit_account)
        AND credit_account <> ''
    GROUP BY ALL
),
paths AS (
    SELECT y, m, src, dst
    FROM transfers
    UNION
    SELECT p.y, p.m, p.src, t.dst
    FROM paths p
    JOIN transfers t ON (t.y, t.m, t.src) = (p.y, p.m, p.dst)
),
circles AS (
    SELECT y, m, src AS account, min(dst) AS circle_account, list(dst) AS members
    FROM (FROM paths INTERSECT SELECT y, m, dst, src FROM paths)
    GROUP BY ALL
)
SELECT
    y AS posting_year,
    m AS posting_month_num,
    account,
    circle_account,
    len(members) AS circle_size,
    sum(amount) AS circle_amount
FROM circles
JOIN transfers USING (y, m)
WHERE list_has_all(members, [src, dst])
GROUP BY ALL
