WITH spending AS (
    SELECT
        posting_year,
        debit_account AS cost_account,
        supplier_account,
        sum(amount_pln) AS spend,
        count(DISTINCT document_number) AS document_count
    FROM ${invoice_lines}
    WHERE posting_date IS NOT NULL AND debit_group = '4'
    GROUP BY ALL
    HAVING spend > 0
)
SELECT
    posting_year,
    cost_account,
    supplier_account,
    CAST(
        row_number() OVER (PARTITION BY posting_year, cost_account ORDER BY spend DESC, supplier_account) AS INT
    ) AS spend_rank,
    spend,
    CAST(spend AS DOUBLE) / sum(spend) OVER (PARTITION BY posting_year, cost_account) AS share,
    document_count
FROM spending
QUALIFY spend_rank <= 10
