WITH lines AS (
    SELECT
        *,
        CASE
            WHEN debit_account = '431' AND credit_account = '231' THEN 'gross'
            WHEN debit_account = '231' AND credit_account IN ('220-ZUS', '220-US') THEN credit_account
            WHEN debit_account = '231' AND credit_group = '1' THEN 'net'
        END AS kind
    FROM ${dated_lines}
),
documents AS (
    SELECT
        posting_year,
        posting_month_num,
        sum(if(kind = 'gross', amount_pln, 0)) AS gross_pay,
        sum(if(kind = '220-ZUS', amount_pln, 0)) AS social_insurance,
        sum(if(kind = '220-US', amount_pln, 0)) AS income_tax,
        sum(if(kind = 'net', amount_pln, 0)) AS net_pay,
        gross_pay - social_insurance - income_tax - net_pay AS uncleared
    FROM lines
    WHERE kind IS NOT NULL
    GROUP BY 1, 2, document_number
)
SELECT
    posting_year,
    posting_month_num,
    sum(COLUMNS(* EXCLUDE (posting_year, posting_month_num))),
    count(*) AS document_count,
    count(*) FILTER (abs(uncleared) > 0.01) AS uncleared_documents
FROM documents
GROUP BY 1, 2
