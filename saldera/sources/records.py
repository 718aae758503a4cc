"""Validate export files and parse their records into ledger rows, using each file's own header.

``records_df`` has the columns ``file_id``, ``record_no`` and ``record_text``. It comes from
:mod:`saldera.sources.landing` or from a table of received files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.functions.delimited import field_count, leaves_quote_open, split_fields
from saldera.operators.joins import broadcast_if_small
from saldera.schemas import CELL_NAMES, EXPORT_HEADERS
from saldera.sources.cells import POLISH, ExportFormat, parse_cells
from saldera.storage.scratch import materialize

OK = "ok"
HEADER_ONLY = "header_only"
EMPTY = "empty"
TOO_FEW_COLUMNS = "too_few_columns"
WRONG_NAMES = "wrong_names"
REJECTED = (EMPTY, TOO_FEW_COLUMNS, WRONG_NAMES)

_BYTE_ORDER_MARK = r"\A\uFEFF"
_PADDED_NAME = r'(?sU)\A\s*("?)\s*(.*?)\s*\1\s*\z'


def validate_files(
    records_df: DataFrame,
    files_df: DataFrame | None = None,
    delimiter: str = POLISH.delimiter,
) -> DataFrame:
    """Validate each file's header (its first non-empty record) and return one materialized result row per file.

    ``files_df`` lists the files to validate and defaults to those that have records. The result has the columns of
    that listing, ``status``, ``header_fields``, the ``missing`` header names, and counts of ``data_rows`` and of
    records with ``unclosed_quotes``. For downstream parsing it also has ``header_no`` and, if the columns are in a
    non-standard order, their ``positions``.
    """
    record = F.col("record_text")
    count_exprs = {
        "records": F.lit(1),
        "unclosed_quotes": leaves_quote_open(record, delimiter).cast("int"),
    }
    stats_df = records_df.withColumns(
        {name: F.when(record != "", expr) for name, expr in count_exprs.items()}
    )
    return validate_files_from_stats(stats_df, files_df, delimiter)


def validate_files_from_stats(
    stats_df: DataFrame,
    files_df: DataFrame | None = None,
    delimiter: str = POLISH.delimiter,
) -> DataFrame:
    """Validate files like :func:`validate_files`, using only the first record and the counts of each file chunk."""
    file_stats_df = stats_df.groupBy("file_id").agg(
        F.min(F.when(F.col("records") > 0, F.struct("record_no", "record_text"))).alias(
            "first"
        ),
        *(F.sum(name).alias(name) for name in ("records", "unclosed_quotes")),
    )
    file_cols = ["file_id"] if files_df is None else files_df.columns
    if files_df is not None:
        file_stats_df = files_df.join(file_stats_df, "file_id", "left")

    header = F.regexp_replace("first.record_text", _BYTE_ORDER_MARK, "")
    headers_df = file_stats_df.withColumns(
        {
            "fields": F.slice(split_fields(header, delimiter), 1, len(EXPORT_HEADERS)),
            "header_fields": F.coalesce(field_count(header, delimiter), F.lit(0)),
            "data_rows": F.greatest(F.col("records") - 1, F.lit(0)),
        }
    )
    header_names = F.transform(
        F.coalesce("fields", F.array()),
        lambda name: F.regexp_extract(name, _PADDED_NAME, 2),
    )
    expected_names = F.lit(EXPORT_HEADERS)
    missing_names = F.array_except(expected_names, "names")
    status = (
        F.when(F.col("header_fields") == 0, EMPTY)
        .when(F.col("header_fields") < len(EXPORT_HEADERS), TOO_FEW_COLUMNS)
        .when(F.size(missing_names) > 0, WRONG_NAMES)
        .when(F.col("data_rows") == 0, HEADER_ONLY)
        .otherwise(OK)
    )
    positions = F.transform(
        expected_names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    validation_df = headers_df.withColumn("names", header_names).select(
        *file_cols,
        status.alias("status"),
        "header_fields",
        missing_names.alias("missing"),
        "data_rows",
        "unclosed_quotes",
        F.col("first.record_no").alias("header_no"),
        F.when(F.col("names") != expected_names, positions).alias("positions"),
    )
    return materialize(validation_df)


def data_records(
    records_df: DataFrame, validation_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the non-empty records after each accepted file's header, with ``extra_cols`` from ``validation_df``."""
    accepted_df = validation_df.filter(F.col("status") == OK).select(
        "file_id", "header_no", *extra_cols
    )
    non_empty_df = records_df.filter(F.col("record_text") != "")
    return non_empty_df.join(broadcast_if_small(accepted_df), "file_id").filter(
        F.col("record_no") > F.col("header_no")
    )


def record_cells(
    records_df: DataFrame, validation_df: DataFrame, delimiter: str = POLISH.delimiter
) -> DataFrame:
    """Return ``file_id`` and 17 untyped cells per data record, padding short records and truncating long ones."""
    # Only files with a non-standard column order need reordering.
    reordered_fields = F.transform(
        "positions", lambda position: F.get("fields", position)
    )
    cells_df = (
        data_records(records_df, validation_df, "positions")
        .withColumn("fields", split_fields(F.col("record_text"), delimiter))
        .withColumn("cells", F.coalesce(reordered_fields, "fields"))
    )
    return cells_df.selectExpr(
        "file_id", *(f"get(cells, {i}) AS {name}" for i, name in enumerate(CELL_NAMES))
    )


def ledger_rows(
    records_df: DataFrame,
    validation_df: DataFrame,
    export_format: ExportFormat = POLISH,
) -> DataFrame:
    """Parse each data record into a typed ledger row with its ``file_id``."""
    return parse_cells(
        record_cells(records_df, validation_df, export_format.delimiter), export_format
    )


def ragged_records(
    records_df: DataFrame, validation_df: DataFrame, delimiter: str = POLISH.delimiter
) -> DataFrame:
    """Return data records whose field count differs from the header's. Loading silently pads or truncates them."""
    field_counts_df = data_records(
        records_df, validation_df, "header_fields"
    ).withColumn("field_count", field_count(F.col("record_text"), delimiter))
    actual = F.col("field_count")
    expected = F.col("header_fields")
    problem = F.when(actual < expected, "short").otherwise("long").alias("problem")
    return field_counts_df.filter(actual != expected).select(
        "file_id", "record_no", problem, actual, expected, "record_text"
    )
