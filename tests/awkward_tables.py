"""Small input tables with ties, duplicates, blanks, nulls and skewed keys. All data is synthetic, even garbled text."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from saldera import schemas
from saldera.sources.tables import INPUT_TABLES
from tests.support import CHART_ROWS, EXPORT_HEADER, make_ledger_row, format_csv_record

SUPPLIERS = ["210-DOSTAWCA-1"] * 4 + ["210-DOSTAWCA-2", "210-DOSTAWCA-3", "210", "210-"]
CUSTOMERS = ["200-KLIENT-1"] * 3 + ["200-KLIENT-2", "200-KLIENT-", "200-KLIENT-Ż"]
COST_CENTRES = [f"501-MPK-{number}" for number in range(5)]
EDGE_CASE_ACCOUNTS = [
    "",
    " ",
    "402 ",
    "999-FOO-1",
    "-",
    "-1",
    "2-0-",
    "210-dostawca-1",
    "222-0",
    "131",
]
# Typical postings as (document type, debit accounts, credit accounts).
POSTING_TEMPLATES = [
    *[("FV", ["401", "402", "223-1"], SUPPLIERS)] * 3,
    *[("WB", SUPPLIERS, ["131", "132"])] * 2,
    ("FS", CUSTOMERS, ["700"]),
    ("FS", ["700", "760"], ["222-1", "222-0"]),
    ("FS", ["222-1"], ["220-KLIENT-1", "220-KLIENT-2", "222-0"]),
    ("NK", [*CUSTOMERS, "700"], ["700", "222-1"]),
    ("WB", ["131", "100"], [*CUSTOMERS, "132"]),
    ("PK", ["431", "231"], ["231", "220-ZUS", "220-US", "131"]),
    ("PK", COST_CENTRES, COST_CENTRES),
]
AMOUNTS = [
    "100",
    "100",
    "200",
    "300",
    "450",
    "700",
    "9000",
    "-100",
    "-200",
    "0",
    "0.005",
    "-0.052",
    "125000",
    None,
]
INVOICE_NUMBERS = [f"F/{number}" for number in range(40)] + [
    "",
    " f/1 ",
    "F-1",
    "ż/1",
    "//",
]
COUNTERPARTY_NAMES = [
    "Żubr Hurt sp. z o.o.",
    "ŻUBR HURT SP Z OO",
    " Żubr  Hurt sp. z o.o",
    "Żubr Hurt sp. z o.o.k",
    "Ab",
    "",
    " ",
]
TAX_IDS = ["1234563218"] * 3 + [
    "PL1234563218",
    "1234563219",
    "DE123456789",
    "CHE123456789",
    "12 34",
    " ",
    "",
]
TEXT_FRAGMENTS = [
    "za",
    "a;b",
    'say "x"',
    "two\nlines",
    "back\\",
    "cr\rlf",
    "NA",
    "null",
    "#",
    "\U0001f9fe",
    "",
]
DATE_CELLS = [
    *[
        "02.01.2025",
        "15.01.2025",
        "7.3.2025 9:40",
        "07/03/2025",
        "2025-03-30 02:30:00",
        "30.03.2025 02:30",
    ]
    * 2,
    *[
        " 05.06.2025 ",
        "01.15.2025",
        "31.02.2025",
        "13.13.2025",
        "1.2/2025",
        "01.02.2025 24:00",
        "brak",
        "  ",
        "",
        None,
    ],
]
NUMBER_CELLS = [
    *["100", "-1520,5", "1.234,56", "1234.56"] * 3,
    *[
        "+15",
        "15e2",
        " 12 ",
        "0,00005",
        "-0,00005",
        "2 480,15",
        "45d",
        "NaN",
        "inf",
        "1,2,3",
        "9" * 15,
        "",
        None,
    ],
]


def write_tables(directory: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table as Parquet and return the directory. Tables with no rows given are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), to_arrow_schema(schema)),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_edge_case_tables(directory: Path, seed: int = 1) -> str:
    """Write the edge-case input tables and return the directory."""
    rng = Random(seed)
    ledger_rows = [_random_ledger_line(rng) for _ in range(1200)]
    export_rows = [_random_export_cells(rng) for _ in range(300)]
    export_files = _files(rng)
    chart_edits = [
        (1, date(2024, 2, 1), "402", "Services", "revenue", "moved"),
        (2, date(2024, 2, 1), "402", "Services", None, "withdrawn"),
        (3, date(2023, 12, 30), "402", "Services", "revenue", "backdated"),
        (4, date(2024, 9, 1), "760", "Other income", "cost", "listed once"),
    ]
    return write_tables(
        directory,
        raw_ledger=ledger_rows + rng.choices(ledger_rows[:40], k=200),
        ledger_export=[
            {"row_id": row_id, "export_no": rng.choice([1, 2, 4]), **row}
            for row_id, row in enumerate(export_rows + rng.choices(export_rows, k=80))
        ],
        export_files=[
            {
                "file_id": file_id,
                "file_name": "wrzesień 1.csv",
                "received_at": datetime(2025, 1, 1 + file_id % 4),
            }
            for file_id in range(len(export_files))
        ],
        export_records=[
            {"file_id": file_id, "record_no": 3 * position - 2, "record_text": text}
            for file_id, records in enumerate(
                [*export_files, [EXPORT_HEADER, "of a file that is not listed"]]
            )
            for position, text in enumerate(records)
        ],
        chart_of_accounts=[
            dict(zip(schemas.CHART_OF_ACCOUNTS.names, row, strict=True))
            for row in CHART_ROWS
        ],
        chart_edits=[
            dict(zip(schemas.CHART_EDITS.names, row, strict=True))
            for row in chart_edits
        ],
        budget=[_random_budget_line(rng, line_id) for line_id in range(300)],
    )


def _random_budget_line(rng: Random, line_id: int) -> dict:
    amount = rng.choice(AMOUNTS)
    account_code = rng.choice(["401", "402", "431", "402 ", "700", "999", "", None])
    values = [
        rng.choice([2023, 2024, 2025, None]),
        rng.choice([*range(14), None]),
        account_code,
        amount and Decimal(amount),
    ]
    return dict(zip(schemas.BUDGET.names, [line_id, *values], strict=True))


def _random_document_number(rng: Random) -> str:
    valid_number = f"{rng.choice('AB')}/{rng.randrange(200):0{rng.choice([1, 3])}d}"
    return rng.choice(
        [valid_number] * 12
        + ["", "A/1", "/7", "A/x", "#;1", f"B/{'9' * 18}", f"B/{'1' * 19}"]
    )


def _random_ledger_line(rng: Random) -> dict:
    choice = rng.choice
    document_type, debit_accounts, credit_accounts = choice(POSTING_TEMPLATES)
    base_date = choice([datetime(2023, 11, 28), datetime(2024, 9, 25)]) + timedelta(
        days=8 * rng.randrange(12)
    )
    posted_at = choice([base_date] * 9 + [base_date + timedelta(hours=23), None])
    amount = choice(AMOUNTS)
    return make_ledger_row(
        _random_document_number(rng),
        choice(choice([debit_accounts] * 12 + [EDGE_CASE_ACCOUNTS])),
        choice(choice([credit_accounts] * 12 + [EDGE_CASE_ACCOUNTS])),
        amount,
        posted_at,
        document_type=choice(
            [document_type] * 20 + [document_type.lower(), f"{document_type} ", ""]
        ),
        amount_original_raw=choice([amount] * 4 + ["23.2558", None]),
        currency=choice(["PLN"] * 5 + ["EUR"] * 4 + ["USD", "pln", ""]),
        exchange_rate_raw=choice(
            ["1", "1", "4.3", "4.31", f"4.{rng.randrange(10**6)}", "0", None]
        ),
        description=choice([" ", ",", ";", "\t"]).join(
            [choice(TEXT_FRAGMENTS), *rng.choices(INVOICE_NUMBERS, k=rng.randrange(3))]
        ),
        counterparty_name=choice(COUNTERPARTY_NAMES),
        counterparty_nip=choice(TAX_IDS),
        invoice_number=choice(
            INVOICE_NUMBERS[:20] if document_type == "NK" else INVOICE_NUMBERS
        ),
        accounting_period=choice([f"{base_date:%Y-%m}"] * 5 + ["2024-1", ""]),
        entered_by=choice(["ewa", "ewa", "Łukasz", ""]),
        entered_at_raw=choice(
            [
                base_date
                + timedelta(days=choice([0, 0, 40]), minutes=15 * rng.randrange(30))
            ]
            * 9
            + [None]
        ),
    )


def _random_export_cells(rng: Random) -> dict:
    row = _random_ledger_line(rng)
    values_by_type = {
        schemas.TIMESTAMP: DATE_CELLS,
        schemas.AMOUNT: NUMBER_CELLS,
        schemas.RATE: NUMBER_CELLS,
    }
    cells = {
        column.cell: rng.choice(
            values_by_type.get(column.data_type, [row[column.name]] * 15 + [None])
        )
        for column in schemas.LEDGER_COLUMNS
    }
    return cells | {
        "nip": rng.choice(["123-456-32-18", "CHE-123.456.789", "ŁÓ_ 1!", None])
    }


def _files(rng: Random) -> list[list[str]]:
    def make_records(count: int, step: int = 1) -> list[str]:
        return [
            format_csv_record(list(_random_export_cells(rng).values())[::step])
            for _ in range(count)
        ]

    reversed_header = ";".join(
        f'" {name}"' for name in reversed(schemas.EXPORT_HEADERS)
    )
    return [
        [
            EXPORT_HEADER,
            *make_records(150),
            "",
            "A/1;FV",
            "a;;",
            ";" * 20,
            "   ",
            *make_records(1) * 2,
        ],
        ["", f"\N{BYTE ORDER MARK}{reversed_header}", *make_records(20, step=-1)],
        [
            f"\N{BYTE ORDER MARK}{EXPORT_HEADER.replace(';', ' ; ')};Uwagi",
            *(f"{text};x" for text in make_records(9)),
            *make_records(2),
        ],
        [EXPORT_HEADER],
        [EXPORT_HEADER, ""],
        [],
        ["", ""],
        [EXPORT_HEADER.rpartition(";")[0], *make_records(2)],
        [EXPORT_HEADER.replace("Kwota_PLN", "kwota_pln"), *make_records(2)],
        [f"Lp;{EXPORT_HEADER}", *make_records(2)],
    ]
