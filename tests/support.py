"""Helpers for building small inputs and comparing results."""

import csv
import io
import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera import schemas
from saldera.operators.hot_keys import SMALL_GROUP_SETTING
from saldera.session import create_small_dataframe
from saldera.sources.tables import INPUT_TABLES
from saldera.staging.ledger import journal_lines

EXPORT_HEADER = ";".join(schemas.EXPORT_HEADERS)
# Spark config that treats even tiny groups as hot keys and splits them into many slices.
FORCE_SLICING_CONF = {
    SMALL_GROUP_SETTING: "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Synthetic chart of accounts with one duplicate revenue code and one null code.
CHART_ROWS = [
    ("131", "Bank", "balance_sheet", "cash"),
    ("200", "Customers", "balance_sheet", "receivables"),
    ("210", "Suppliers", "balance_sheet", "payables"),
    ("222-1", "Output VAT", "vat", "due"),
    ("223-1", "Input VAT", "vat", None),
    ("401", "Materials", "cost", "running"),
    ("402", "Services", "cost", "running"),
    ("431", "Wages", "cost", "wages"),
    ("700", "Sales", "revenue", "core"),
    ("760", "Other income", "revenue", "other"),
    ("760", "Other income, old name", "revenue", "other"),
    (None, "Forgotten", "cost", None),
]


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_ledger_row(
    document_number: str,
    debit: str,
    credit: str,
    amount,
    posting_date="2024-01-15",
    **overrides,
) -> dict:
    """Build a raw ledger row. The document type is the number's prefix; unspecified text columns are blank."""
    row = {
        column.name: "" if column.data_type == schemas.TEXT else None
        for column in schemas.LEDGER_COLUMNS
    }
    row |= {
        "document_number": document_number,
        "document_type": document_number[:2],
        "document_date_raw": posting_date,
        "posting_date_raw": posting_date,
        "debit_account": debit,
        "credit_account": credit,
        "amount_original_raw": amount,
        "currency": "PLN",
        "amount_pln_raw": amount,
        "exchange_rate_raw": 1,
        **overrides,
    }
    for column in schemas.LEDGER_COLUMNS:
        if row[column.name] is not None and column.data_type != schemas.TEXT:
            convert = (
                datetime.fromisoformat
                if column.data_type == schemas.TIMESTAMP
                else Decimal
            )
            row[column.name] = convert(str(row[column.name]))
    return row


def make_raw_ledger_df(spark: SparkSession, *ledger_rows: dict) -> DataFrame:
    """Build a raw ledger DataFrame from rows created by :func:`make_ledger_row`."""
    return create_small_dataframe(
        spark,
        [[row[name] for name in schemas.RAW_NAMES] for row in ledger_rows],
        schemas.RAW_LEDGER,
    )


def make_journal_lines_df(spark: SparkSession, *ledger_rows: dict) -> DataFrame:
    """Build a journal lines DataFrame from rows created by :func:`make_ledger_row`."""
    return journal_lines(make_raw_ledger_df(spark, *ledger_rows))


def make_chart_df(spark: SparkSession) -> DataFrame:
    """Return the synthetic chart of accounts as a DataFrame."""
    return create_small_dataframe(spark, CHART_ROWS, schemas.CHART_OF_ACCOUNTS)


def format_csv_record(cells: list[str | None], delimiter: str = ";") -> str:
    """Format the cells as a single CSV record, quoting where needed."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def make_export_record(
    document_number: str,
    debit: str,
    credit: str,
    amount: str,
    posting_date: str = "15.01.2024",
    **overrides,
) -> str:
    """Build a CSV record for an export file. Unspecified cells are blank."""
    cells = {
        **dict.fromkeys(schemas.CELL_NAMES, ""),
        **{
            "nr_dok": document_number,
            "typ_dok": document_number[:2],
            "data_dok": posting_date,
            "data_ks": posting_date,
        },
        **{
            "konto_wn": debit,
            "konto_ma": credit,
            "kwota": amount,
            "waluta": "PLN",
            "kwota_pln": amount,
            "kurs": "1",
        },
        **overrides,
    }
    return format_csv_record(list(cells.values()))


def write_export(path: Path, *records: str, header: str = EXPORT_HEADER) -> None:
    """Write an export file."""
    path.write_bytes("\n".join([header, *records]).encode())


def write_chart(path: Path) -> str:
    """Write the synthetic chart of accounts as a comma-delimited file and return its path."""
    rows = [schemas.CHART_OF_ACCOUNTS.names, *CHART_ROWS]
    path.write_text(
        "\n".join(format_csv_record(row, ",") for row in rows), encoding="utf-8"
    )
    return str(path)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a pass-through filter that fails each task when it reaches its third row."""
    return df.filter(
        F.assert_true(
            F.monotonically_increasing_id() % 2**33 < 2, "task stopped"
        ).isNull()
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*(columns or ["*"]))
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def measuring(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list populated on exit with a metric, such as ``shuffleWriteBytes``, for each stage run in the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metric_values = []
    sc.addJobTag(job_tag)
    yield metric_values
    sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long-running session, skipped stages are evicted from the status store immediately.
        with suppress(Py4JJavaError):
            metric_values.append(
                getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
            )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns and rows match the SQL result, ignoring row order. Only floats are compared approximately."""
    expected = connection.sql(sql).to_arrow_table()
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    # The safe cast raises an error instead of losing precision.
    actual_sorted = _sort_table(actual)
    expected_sorted = _sort_table(expected.cast(actual.schema))
    if actual_sorted.equals(expected_sorted):
        return
    for actual_row, expected_row in zip_longest(
        actual_sorted.to_pylist(), expected_sorted.to_pylist(), fillvalue={}
    ):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            map(_nearly_equal, actual_row.values(), expected_row.values())
        )
        assert (
            rows_match
        ), f"{actual_sorted.num_rows} rows for {expected_sorted.num_rows}, with {actual_row} in place of {expected_row}"


def _sort_table(table: pa.Table) -> pa.Table:
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_floating(field.type)
        ]
    )


def _nearly_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
