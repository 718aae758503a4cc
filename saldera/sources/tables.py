"""Read job input tables by name from a warehouse or a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera import schemas
from saldera.functions.parsing import DateOrder
from saldera.sources.cells import POLISH, ExportFormat, parse_cells
from saldera.storage.warehouse import Warehouse

RAW_NAMESPACE = "raw"
INPUT_TABLES = {
    "raw_ledger": schemas.RAW_LEDGER,
    "ledger_export": schemas.LEDGER_EXPORT,
    "export_files": schemas.EXPORT_FILES,
    "export_records": schemas.EXPORT_RECORDS,
    "chart_of_accounts": schemas.CHART_OF_ACCOUNTS,
    "chart_edits": schemas.CHART_EDITS,
    "budget": schemas.BUDGET,
}
# The export_no of the export that a warehouse's raw ledger was loaded from.
LOADED_EXPORT = 0

Source = Warehouse | str
"""A warehouse with ``raw.<name>`` tables, or a directory with ``<name>.parquet`` files or subdirectories."""


def raw_table(table_name: str) -> str:
    """Return the qualified warehouse name of an input table."""
    return f"{RAW_NAMESPACE}.{table_name}"


def read_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read an input table with exactly the columns of its declared schema."""
    schema = INPUT_TABLES[table_name]
    if isinstance(source, Warehouse):
        return source.read(raw_table(table_name)).select(*schema.names)
    return spark.read.schema(schema).parquet(f"{source}/{table_name}.parquet")


def get_export_format(source: Source) -> ExportFormat:
    """Return the format of a warehouse's most recently archived export, falling back to ``POLISH``."""
    options = isinstance(source, Warehouse) and source.notes(
        raw_table("ledger_export")
    ).get("format")
    return (
        ExportFormat(**options | {"date_order": DateOrder(options["date_order"])})
        if options
        else POLISH
    )


def read_later_exports(spark: SparkSession, source: Source) -> DataFrame:
    """Read and parse the exports received after the raw ledger was loaded."""
    cells_df = read_table(spark, source, "ledger_export")
    later_df = (
        cells_df.filter(F.col("export_no") != LOADED_EXPORT)
        if isinstance(source, Warehouse)
        else cells_df
    )
    return parse_cells(later_df, get_export_format(source))


def get_target_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Return the warehouse for job output: ``source`` itself, or a scratch one as directory sources are read-only."""
    return source if isinstance(source, Warehouse) else Warehouse.scratch(spark)
