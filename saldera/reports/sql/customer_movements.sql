-- What each side of a line adds to a customer's debt: sales and their VAT count up, receipts down.
SELECT *, account[12:] AS customer, if(document_type = 'WB', -amount_pln, amount_pln) AS debt
FROM ${account_sides}
WHERE document_type IN ('FS', 'NK') AND starts_with(account, if(direction = 1, '200-KLIENT-', '220-KLIENT-'))
    OR document_type = 'WB' AND direction = -1 AND starts_with(account, '200-KLIENT-')
