"""Full-refresh loads of export files and manually maintained lookup tables into the warehouse."""

import logging
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera.schemas import CELL_NAMES
from saldera.sources.cells import POLISH, ExportFormat
from saldera.sources.landing import parse_records, list_files, read_text_lines
from saldera.sources.load_log import log_failure, log_load
from saldera.sources.records import (
    OK,
    validate_files_from_stats,
    ledger_rows,
    record_cells,
)
from saldera.sources.tables import INPUT_TABLES, LOADED_EXPORT, RAW_NAMESPACE, raw_table
from saldera.storage.warehouse import Warehouse

RAW_LEDGER = raw_table("raw_ledger")
CHART_OF_ACCOUNTS = raw_table("chart_of_accounts")

log = logging.getLogger(__name__)


class Export(NamedTuple):
    """A parsed export: per-file validation results, raw records, and typed rows from the accepted files."""

    verdicts: DataFrame
    records: DataFrame
    rows: DataFrame


def read_exports(
    spark: SparkSession, path: str, export_format: ExportFormat = POLISH
) -> Export:
    """Read and validate a single export file or every file in a directory."""
    lines_df = read_text_lines(spark.read, path)
    records_df, stats_df = parse_records(lines_df, export_format.delimiter)
    validation_df = validate_files_from_stats(
        stats_df, list_files(lines_df), export_format.delimiter
    )
    return Export(
        validation_df, records_df, ledger_rows(records_df, validation_df, export_format)
    )


def refresh_raw_ledger(
    warehouse: Warehouse, ledger_df: DataFrame, is_empty: bool | None = None
) -> bool:
    """Overwrite the raw table with ``ledger_df`` unless it is empty, and return whether the table was overwritten.

    The namespace and table are created on first use. Pass ``is_empty``, if known, to avoid an extra Spark action.
    """
    warehouse.ensure_namespace(RAW_NAMESPACE)
    warehouse.ensure_table(RAW_LEDGER, ledger_df.schema)
    if ledger_df.isEmpty() if is_empty is None else is_empty:
        log.warning("No rows to load; %s stays as it is", RAW_LEDGER)
        return False
    warehouse.replace(RAW_LEDGER, ledger_df, control_column="amount_pln_raw")
    return True


def load_exports(
    warehouse: Warehouse,
    path: str,
    export_format: ExportFormat = POLISH,
    load_id: str | None = None,
    keep_originals: bool = False,
) -> DataFrame:
    """Refresh the raw table from all valid files in ``path``, log every file, and return the table.

    The table has the 17 ledger columns and each row's source ``file_id``. If no file is valid, the existing table is
    kept, or an empty one is created. Failures are logged and re-raised, and also leave the table unchanged.
    Set ``keep_originals`` to also archive the unparsed export with :func:`store_originals`.
    """
    try:
        export = read_exports(warehouse.spark, path, export_format)
        if keep_originals:
            store_originals(warehouse, export, LOADED_EXPORT, export_format)
        is_empty = export.verdicts.filter(F.col("status") == OK).isEmpty()
        replaced = refresh_raw_ledger(warehouse, export.rows, is_empty)
    except Exception as error:
        log_failure(warehouse, path, error)
        raise
    raw_df = warehouse.read(RAW_LEDGER)
    log_load(warehouse, export.verdicts, raw_df if replaced else export.rows, load_id)
    return raw_df


def store_originals(
    warehouse: Warehouse,
    export: Export,
    export_no: int,
    export_format: ExportFormat = POLISH,
) -> None:
    """Archive an export as received, for jobs that inspect files and cells or trace documents across exports.

    Its file listing, records and untyped cells overwrite any data stored under the same ``export_no``.
    """
    part_id = f"export-{export_no}"
    cell_table = raw_table("ledger_export")
    file_id = F.xxhash64(F.lit(export_no), "file_id").alias("file_id")
    files_df = export.verdicts.select(file_id, "file_id", F.localtimestamp()).toDF(
        *INPUT_TABLES["export_files"].names
    )
    records_df = warehouse.append(
        raw_table("export_records"),
        export.records.withColumn("file_id", file_id),
        part_id,
    )
    warehouse.append(raw_table("export_files"), files_df, part_id)

    warehouse.ensure_table(cell_table, INPUT_TABLES["ledger_export"])
    max_row_id = warehouse.read(cell_table).agg(F.max("row_id")).first()[0] or 0
    cells_df = record_cells(
        records_df,
        export.verdicts.withColumn("file_id", file_id),
        export_format.delimiter,
    )
    id_cols = (F.monotonically_increasing_id() + max_row_id + 1).alias("row_id"), F.lit(
        export_no
    ).alias("export_no")
    warehouse.append(
        cell_table,
        cells_df.select(*id_cols, *CELL_NAMES),
        part_id,
        {"format": asdict(export_format)},
    )


def seed_chart(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the chart of accounts from a CSV file and return the table."""
    return seed_table(warehouse, "chart_of_accounts", path)


def seed_table(warehouse: Warehouse, table_name: str, path: str) -> DataFrame:
    """Overwrite the chart of accounts, chart edits or budget table from a CSV file.

    Codes are read as strings to preserve leading zeros (``010``). A header that does not match the schema fails the
    load instead of misaligning columns.
    """
    warehouse.ensure_namespace(RAW_NAMESPACE)
    seed_df = warehouse.spark.read.schema(INPUT_TABLES[table_name]).csv(
        path,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        encoding="UTF-8",
    )
    return warehouse.replace(raw_table(table_name), seed_df)
