"""Write the raw ledger to files in the export format, for auditors or downstream systems."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldera.functions.delimited import first_field
from saldera.functions.parsing import format_decimal
from saldera.schemas import EXPORT_HEADERS, LEDGER_COLUMNS, TIMESTAMP, LedgerColumn
from saldera.session import ObservedMetrics
from saldera.sources.cells import POLISH
from saldera.sources.landing import parse_records, read_text_lines
from saldera.storage.files import Folder
from saldera.storage.warehouse import Warehouse

LEDGER_EXPORT = "exports.ledger"

_CURRENT = "current"
_WRITE_OPTIONS = {
    "header": True,
    "sep": POLISH.delimiter,
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a first field that starts with the comment character. Use the delimiter, which is quoted anyway.
    "comment": POLISH.delimiter,
}


class ExportMismatchError(RuntimeError):
    """Raised when the exported record count does not match the ledger row count."""


def export_cells(raw_df: DataFrame) -> DataFrame:
    """Format the raw ledger columns as strings and rename them to the export headers."""
    return raw_df.select(
        *(_as_text(column).alias(column.header) for column in LEDGER_COLUMNS)
    )


def write_ledger_export(
    warehouse: Warehouse, raw_df: DataFrame, records_per_file: int = 50_000
) -> DataFrame:
    """Overwrite :func:`export_folder` with ``raw_df`` as CSV files, each with a header.

    Files are written to a temporary directory that replaces the previous export once complete. The previous export is
    kept in a sibling directory. The new files are then read back and their record count is checked against ``raw_df``.
    Returns each data record as written, with its document number.
    """
    base_dir = Folder(warehouse.spark, warehouse.home(LEDGER_EXPORT))
    write_id = uuid.uuid4().hex
    temp_dir = f"draft-{write_id}"
    metrics = ObservedMetrics(F.count("*"))
    writer = metrics.over(export_cells(raw_df)).write.options(
        maxRecordsPerFile=records_per_file, **_WRITE_OPTIONS
    )
    writer.csv(f"{base_dir.path}/{temp_dir}")
    if base_dir.has(_CURRENT):
        base_dir.rename(_CURRENT, f"before-{write_id}")
    base_dir.rename(temp_dir, _CURRENT)

    records_df, stats_df = parse_records(
        read_text_lines(warehouse.spark.read, export_folder(warehouse))
    )
    written = (
        stats_df.agg(F.sum("records") - F.count_distinct("file_id")).first()[0] or 0
    )
    if written != (expected := metrics.values()[0] or 0):
        raise ExportMismatchError(
            f"Read back {written} records of {expected} from {export_folder(warehouse)}"
        )
    record = F.col("record_text")
    data_records_df = records_df.filter(record != POLISH.delimiter.join(EXPORT_HEADERS))
    return data_records_df.select(
        first_field(record, POLISH.delimiter).alias("document_number"), record
    )


def export_folder(warehouse: Warehouse) -> str:
    """Return the directory that contains only the latest export's files."""
    return f"{warehouse.home(LEDGER_EXPORT)}/{_CURRENT}"


def _as_text(column: LedgerColumn) -> Column:
    value = F.col(column.name)
    if column.data_type == TIMESTAMP:
        # Formatting the timestamp directly would apply the session time zone and shift times in a DST transition.
        date_str = F.date_format(value.cast("date"), "dd.MM.yyyy")
        return (
            F.concat(date_str, F.substring(value.cast("string"), 11, 6))
            if column.name == "entered_at_raw"
            else date_str
        )
    if isinstance(column.data_type, DecimalType):
        return format_decimal(value, POLISH.decimal_mark)
    return value
