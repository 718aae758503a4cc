"""Bookkeeping conventions of the ledger: document types, account numbers and currencies."""

from decimal import Decimal

# Document type codes of the ERP system.
PURCHASE = "FV"
SALE = "FS"
BANK = "WB"
JOURNAL = "PK"
CREDIT_NOTE = "NK"

# The reporting category of each document type.
DOCUMENT_CATEGORIES = {
    PURCHASE: "purchase_invoice",
    SALE: "sales_invoice",
    BANK: "bank_statement",
    JOURNAL: "journal_entry",
    CREDIT_NOTE: "credit_note",
}
OTHER_CATEGORY = "other"

# Second segments that mark an analytical sub-account: customer, supplier, social insurance, tax office.
ANALYTICAL_SEGMENTS = ("KLIENT", "DOSTAWCA", "ZUS", "US")
# Second segments that belong to the account code itself, as in the VAT account 222-1.
CODE_SEGMENTS = ("0", "1", "2")

# Account number prefixes.
CASH_PREFIX = "1"
RECEIVABLES_PREFIX = "200"
PAYABLES_PREFIX = "210"
TAX_PREFIX = "22"
COST_PREFIX = "4"
REVENUE_PREFIX = "7"
CUSTOMER_PREFIX = "200-KLIENT-"
SUPPLIER_PREFIX = "210-DOSTAWCA-"
CUSTOMER_VAT_PREFIX = "220-KLIENT-"

# VAT accounts.
EXPORT_VAT_ACCOUNT = "222-0"
OUTPUT_VAT_ACCOUNT = "222-1"
INPUT_VAT_ACCOUNT = "223-1"
# Standard VAT rate, which applies to the output and input VAT accounts.
VAT_RATE = Decimal("0.23")

# Payroll accounts.
WAGES_ACCOUNT = "431"
WAGES_CLEARING_ACCOUNT = "231"
SOCIAL_INSURANCE_ACCOUNT = "220-ZUS"
INCOME_TAX_ACCOUNT = "220-US"

# Currencies expected in the ledger.
HOME_CURRENCY = "PLN"
FOREIGN_CURRENCIES = ("EUR", "USD", "GBP", "CHF")

# Amounts that differ by at most 0.01 PLN are treated as equal.
TOLERANCE = Decimal("0.01")
# Maximum difference between monthly input and output VAT that is accepted without review.
VAT_GAP_BOUND = Decimal(20000)
