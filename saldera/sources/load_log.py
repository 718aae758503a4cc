"""JSON load log: a report entry for each accepted file and an error entry for each rejected or failed file."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera.schemas import EXPORT_HEADERS, LEDGER_COLUMNS, TIMESTAMP
from saldera.session import create_small_dataframe
from saldera.sources.records import EMPTY, OK, REJECTED, TOO_FEW_COLUMNS
from saldera.storage.warehouse import Warehouse

LOAD_LOG = "raw.load_log"

DATE_COLUMNS = [
    column.name for column in LEDGER_COLUMNS if column.data_type == TIMESTAMP
]
# One flag per load step. Each is true if and only if the file has data rows.
STEP_FLAGS = (
    "file_loaded",
    "columns_stripped",
    "dates_converted",
    "tax_ids_cleaned",
    "numbers_converted",
)

_NO_HEADER = "The file has no header"
_ENTRY_TYPES = {
    "time": "string",
    "file_id": "string",
    "status": "string",
    "error_type": "string",
    "message": "string",
    **dict.fromkeys((*STEP_FLAGS, "stored"), "boolean"),
    "rows_read": "bigint",
    "unclosed_quotes": "bigint",
    "numeric_errors": "bigint",
    "date_errors": "map<string,bigint>",
    "document_types": "map<string,bigint>",
}


def build_report_entries(validation_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Build one entry per accepted file, counting rows, unclosed quotes, null amounts and dates, and document types."""
    count_exprs = {
        "rows_read": F.count("*"),
        "numeric_errors": F.count_if(F.col("amount_pln_raw").isNull()),
        **{name: F.count_if(F.col(name).isNull()) for name in DATE_COLUMNS},
    }
    per_type_df = ledger_df.groupBy("file_id", "document_type").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    type_counts = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("document_type", "rows_read")))
    )
    per_file_df = per_type_df.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        type_counts.alias("document_types"),
    )
    accepted_df = (
        validation_df.filter(~F.col("status").isin(*REJECTED))
        .join(per_file_df, "file_id", "left")
        .fillna(0, list(count_exprs))
    )
    return _to_log_entries(
        accepted_df.withColumns(
            {
                **dict.fromkeys(STEP_FLAGS, F.col("status") == OK),
                "stored": F.lit(True),
                "date_errors": F.map_from_arrays(
                    F.lit(DATE_COLUMNS), F.array(*DATE_COLUMNS)
                ),
            }
        )
    )


def build_rejection_entries(validation_df: DataFrame) -> DataFrame:
    """Build one error entry per file that is empty, has too few columns or has incorrect header names."""
    status = F.col("status")
    too_few_columns_message = F.format_string(
        f"The header has %d of {len(EXPORT_HEADERS)} columns", "header_fields"
    )
    message = (
        F.when(status == EMPTY, _NO_HEADER)
        .when(status == TOO_FEW_COLUMNS, too_few_columns_message)
        .otherwise(F.concat(F.lit("The header lacks "), F.array_join("missing", ", ")))
    )
    rejected_df = validation_df.filter(status.isin(*REJECTED))
    return _to_log_entries(
        rejected_df.select(
            "file_id",
            F.lit("error").alias("status"),
            status.alias("error_type"),
            message.alias("message"),
        )
    )


def log_load(
    warehouse: Warehouse,
    validation_df: DataFrame,
    ledger_df: DataFrame,
    load_id: str | None = None,
) -> DataFrame:
    """Append a load's log entries and return them as stored. Retries with the same ``load_id`` are idempotent."""
    entries_df = build_report_entries(validation_df, ledger_df).union(
        build_rejection_entries(validation_df)
    )
    return warehouse.append(LOAD_LOG, entries_df, load_id, file_format="json")


def log_rejections(
    warehouse: Warehouse, validation_df: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Append only the error entries, for a validation-only run."""
    return warehouse.append(
        LOAD_LOG, build_rejection_entries(validation_df), load_id, file_format="json"
    )


def log_failure(warehouse: Warehouse, source_path: str, error: Exception) -> None:
    """Append an error entry for a load that failed to read ``source_path`` or write its rows."""
    entries_df = _build_error_entries(
        warehouse.spark, [source_path], type(error).__name__, str(error)
    )
    warehouse.append(LOAD_LOG, entries_df, file_format="json")


def log_empty_files(warehouse: Warehouse, file_ids: Sequence[str]) -> None:
    """Append an error entry for each of the given zero-byte files that has not been logged yet."""
    logged_ids = warehouse.notes(LOAD_LOG).get("empty_files", [])
    if new_ids := sorted(set(file_ids) - set(logged_ids)):
        entries_df = _build_error_entries(warehouse.spark, new_ids, EMPTY, _NO_HEADER)
        warehouse.append(
            LOAD_LOG,
            entries_df,
            notes={"empty_files": list(file_ids)},
            file_format="json",
        )


def flatten_report_entries(entries_df: DataFrame) -> DataFrame:
    """Flatten reports to one row per file and document type. A file without data gets one row with a null type."""
    per_type_df = entries_df.filter(F.col("status") != "error").select(
        "*", F.explode_outer("document_types").alias("document_type", "type_rows")
    )
    return per_type_df.fillna(0, "type_rows").select(
        "file_id",
        "document_type",
        "type_rows",
        "file_loaded",
        "rows_read",
        "numeric_errors",
        *(
            F.col("date_errors")[name].alias(f"{name.removesuffix('_raw')}_errors")
            for name in DATE_COLUMNS
        ),
    )


def _build_error_entries(
    spark: SparkSession, file_ids: Sequence[str], error_type: str, message: str
) -> DataFrame:
    rows = [(file_id, "error", error_type, message) for file_id in file_ids]
    errors_df = create_small_dataframe(
        spark, rows, "file_id string, status string, error_type string, message string"
    )
    return _to_log_entries(errors_df.coalesce(1))


def _to_log_entries(df: DataFrame) -> DataFrame:
    """Add a UTC timestamp and conform rows to the log schema. Null fields are omitted from the JSON output."""
    columns: dict[str, Column] = {name: F.col(name) for name in df.columns}
    columns["time"] = F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}")
    return df.select(
        *(
            columns.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in _ENTRY_TYPES.items()
        )
    )
