-- Walks each group line by line with a stack of the positive lines that are still open.
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT
        debit_account,
        credit_account,
        abs(amount_pln) AS size,
        amount_pln > 0 AS opens,
        {doc: document_number, posted: posting_date} AS line,
        row_number() OVER (alike ORDER BY posting_date, amount_pln DESC, document_number) AS step
    FROM ${dated_lines}
    WHERE amount_pln <> 0
    WINDOW alike AS (PARTITION BY debit_account, credit_account, abs(amount_pln))
    QUALIFY min(amount_pln) OVER alike < 0
),
stacks AS (
    SELECT debit_account, credit_account, size, step, [line][2:] AS stack
    FROM lines
    WHERE step = 1
    UNION ALL
    SELECT
        debit_account,
        credit_account,
        size,
        step + 1,
        if(opens, list_prepend(line, stack), stack[2:])
    FROM stacks
    JOIN lines USING (debit_account, credit_account, size, step)
)
SELECT
    debit_account,
    credit_account,
    size AS amount_pln,
    stack[1].doc AS original_document,
    stack[1].posted AS original_date,
    line.doc AS reversal_document,
    line.posted AS reversal_date,
    CAST(reversal_date - original_date AS INT) AS days_between
FROM stacks
JOIN lines USING (debit_account, credit_account, size, step)
WHERE NOT opens AND len(stack) > 0
