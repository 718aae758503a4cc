WITH movements AS (
    SELECT 'customer ' || customer AS party, counterparty_nip, debt, 0 AS owed
    FROM ${customer_movements}
    UNION ALL
    SELECT supplier_account, counterparty_nip, 0, amount_pln
    FROM ${invoice_lines}
    UNION ALL
    SELECT supplier_account, counterparty_nip, 0, -amount_pln
    FROM ${payment_lines}
),
owners AS (
    SELECT party, normal_id
    FROM movements
    JOIN ${check_tax_ids} USING (counterparty_nip)
    WHERE status <> 'blank'
    GROUP BY party, normal_id
    QUALIFY row_number() OVER (PARTITION BY party ORDER BY count(*) DESC, normal_id) = 1
)
SELECT normal_id, sum(debt) AS receivable, sum(owed) AS payable, least(receivable, payable) AS nettable
FROM movements
JOIN owners USING (party)
GROUP BY 1
HAVING nettable > 0
