"""Financial reports: profit and loss, VAT, payables, receivables, the general ledger, cash and currencies."""
