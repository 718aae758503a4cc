"""Named jobs that validate, parse, profile and write exports from the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera.sources import inspection, writer
from saldera.sources.cells import parse_cells
from saldera.sources.load_log import log_load, log_rejections, flatten_report_entries
from saldera.sources.records import validate_files, ledger_rows, ragged_records
from saldera.sources.tables import (
    Source,
    get_export_format,
    read_table,
    get_target_warehouse,
)


def validate_export_files(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the header of each received file.

    The ``status`` is ok, header_only, or the reason for rejection: empty, too_few_columns or wrong_names. Rejections
    are also written to the load log, so no file is dropped silently.
    """
    _, validation_df = _read_and_validate_exports(spark, source)
    log_rejections(get_target_warehouse(spark, source), validation_df)
    missing_count = F.size("missing").alias("missing_names")
    return validation_df.select(
        "file_id", "file_name", "status", "header_fields", missing_count, "data_rows"
    )


def find_ragged_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return records whose field count differs from their file's header.

    Loading silently pads or truncates these records, but they usually indicate a truncated file or an extra delimiter.
    """
    return ragged_records(
        *_read_and_validate_exports(spark, source), get_export_format(source).delimiter
    )


def load_report(spark: SparkSession, source: Source) -> DataFrame:
    """Append a JSON report for each received file to the load log.

    Returns the logged reports as one row per file and document type, with the file's null amount and date counts. A
    spike in those counts is an early sign of a bad export.
    """
    records_df, validation_df = _read_and_validate_exports(spark, source)
    entries_df = log_load(
        get_target_warehouse(spark, source),
        validation_df,
        ledger_rows(records_df, validation_df, get_export_format(source)),
    )
    return flatten_report_entries(entries_df).withColumn(
        "file_id", F.col("file_id").cast("bigint")
    )


def parse_export_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the string cells of exports into typed ledger rows.

    No rows are dropped. Unparseable dates and numbers become null, so a malformed cell never fails a load.
    """
    return parse_cells(
        read_table(spark, source, "ledger_export"), get_export_format(source)
    )


def quarantine_parse_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine export lines with a blank or unparseable date or number.

    Returns one row per failed cell with its original text, which a bookkeeper needs to correct it.
    """
    cells_df = read_table(spark, source, "ledger_export")
    return inspection.quarantine_parse_failures(
        get_target_warehouse(spark, source), cells_df, get_export_format(source)
    )


def date_order_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the impact of month-first date parsing on each accounting period.

    Use this to explain differences between current figures and those from a loader that inferred the date order.
    """
    return inspection.date_order_impact(
        read_table(spark, source, "ledger_export"), get_export_format(source)
    )


def profile_export_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column of each export: blanks, distinct values, and the longest and most frequent value.

    Comparing consecutive exports reveals format changes before they produce nulls.
    """
    return inspection.profile_columns(read_table(spark, source, "ledger_export"))


def write_ledger_export(spark: SparkSession, source: Source) -> DataFrame:
    """Write the raw ledger to export files for an auditor or another system.

    Returns the records read back from the files, after verifying the record count.
    """
    return writer.write_ledger_export(
        get_target_warehouse(spark, source), read_table(spark, source, "raw_ledger")
    )


def _read_and_validate_exports(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    records_df = read_table(spark, source, "export_records")
    return records_df, validate_files(
        records_df,
        read_table(spark, source, "export_files"),
        get_export_format(source).delimiter,
    )
