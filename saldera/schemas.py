"""Explicit input schemas. Types are never inferred, which prevents schema drift between loads."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 4)
RATE = DecimalType(18, 6)
TOTAL = DecimalType(28, 4)


class LedgerColumn(NamedTuple):
    """A ledger column definition: export file header, untyped cell name, and parsed column name and type."""

    header: str
    cell: str
    name: str
    data_type: DataType


# The 17 columns of a ledger export, in the order the ERP system writes them.
LEDGER_COLUMNS = (
    LedgerColumn("Nr_dok", "nr_dok", "document_number", TEXT),
    LedgerColumn("Typ_dok", "typ_dok", "document_type", TEXT),
    LedgerColumn("Data_dok", "data_dok", "document_date_raw", TIMESTAMP),
    LedgerColumn("Data_ks", "data_ks", "posting_date_raw", TIMESTAMP),
    LedgerColumn("Konto_Wn", "konto_wn", "debit_account", TEXT),
    LedgerColumn("Konto_Ma", "konto_ma", "credit_account", TEXT),
    LedgerColumn("Kwota", "kwota", "amount_original_raw", AMOUNT),
    LedgerColumn("Waluta", "waluta", "currency", TEXT),
    LedgerColumn("Kwota_PLN", "kwota_pln", "amount_pln_raw", AMOUNT),
    LedgerColumn("Kurs", "kurs", "exchange_rate_raw", RATE),
    LedgerColumn("Opis", "opis", "description", TEXT),
    LedgerColumn("Podmiot", "podmiot", "counterparty_name", TEXT),
    LedgerColumn("NIP", "nip", "counterparty_nip", TEXT),
    LedgerColumn("Nr_faktury", "nr_faktury", "invoice_number", TEXT),
    LedgerColumn("Okres_ks", "okres_ks", "accounting_period", TEXT),
    LedgerColumn("Użytkownik", "uzytkownik", "entered_by", TEXT),
    LedgerColumn("Data_wpisu", "data_wpisu", "entered_at_raw", TIMESTAMP),
)

EXPORT_HEADERS = [column.header for column in LEDGER_COLUMNS]
CELL_NAMES = [column.cell for column in LEDGER_COLUMNS]
RAW_NAMES = [column.name for column in LEDGER_COLUMNS]


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_CELL_TYPES = dict.fromkeys(CELL_NAMES, TEXT)
_CHART_TYPES = dict.fromkeys(
    ("account_code", "account_name", "account_category", "account_type"), TEXT
)

RAW_LEDGER = _struct(**{column.name: column.data_type for column in LEDGER_COLUMNS})
LEDGER_EXPORT = _struct(row_id=LongType(), export_no=IntegerType(), **_CELL_TYPES)
EXPORT_FILES = _struct(file_id=LongType(), file_name=TEXT, received_at=TIMESTAMP)
EXPORT_RECORDS = _struct(file_id=LongType(), record_no=LongType(), record_text=TEXT)
CHART_OF_ACCOUNTS = _struct(**_CHART_TYPES)
CHART_EDITS = _struct(edit_id=LongType(), valid_from=DateType(), **_CHART_TYPES)
BUDGET = _struct(
    budget_line_id=LongType(),
    budget_year=IntegerType(),
    budget_month=IntegerType(),
    account_code=TEXT,
    amount_pln=AMOUNT,
)
