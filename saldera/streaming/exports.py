"""Streaming jobs that ingest export files from a landing folder, and deduplicate and aggregate their lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldera import schemas
from saldera.conventions import TOLERANCE
from saldera.reports.general_ledger import side_totals
from saldera.sources.cells import POLISH, ExportFormat, parse_cells
from saldera.sources.landing import parse_records, read_text_lines
from saldera.sources.load_log import LOAD_LOG, log_empty_files, log_load
from saldera.sources.loader import RAW_LEDGER
from saldera.sources.records import validate_files_from_stats, ledger_rows
from saldera.sources.tables import RAW_NAMESPACE
from saldera.storage.files import Folder
from saldera.storage.keyed import KeyedTable
from saldera.storage.warehouse import Warehouse
from saldera.streaming.runtime import (
    BATCH_BYTES,
    LARGE_STATE_SETTINGS,
    batch_part,
    merge_earlier_batches,
    start,
    upsert_batch,
)

DISTINCT_LINES = "live.distinct_export_lines"
LATEST_DOCUMENTS = "live.latest_documents"


def stream_load_exports(
    folder: str,
    warehouse: Warehouse,
    interval: str | None = None,
    export_format: ExportFormat = POLISH,
) -> StreamingQuery:
    """Append each valid file that arrives in ``folder`` to the raw table exactly once, and log every file.

    Files must arrive atomically, for example by being moved in. Zero-byte files never reach a micro-batch, so they are
    logged whenever the job starts.
    """
    warehouse.ensure_namespace(RAW_NAMESPACE)
    log_empty_files(warehouse, Folder(warehouse.spark, folder).empty_files())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        records, file_stats = parse_records(batch_df, export_format.delimiter)
        validation_results = validate_files_from_stats(
            file_stats, delimiter=export_format.delimiter
        )
        loaded_df = warehouse.append(
            RAW_LEDGER,
            ledger_rows(records, validation_results, export_format),
            batch_part(batch_id),
        )
        log_load(warehouse, validation_results, loaded_df, batch_part(batch_id))
        for table in (RAW_LEDGER, LOAD_LOG):
            merge_earlier_batches(warehouse, table, batch_id)

    reader = warehouse.spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    schema = f"file_id string, {schemas.RAW_LEDGER.toDDL()}"
    return start(
        read_text_lines(reader, folder),
        warehouse,
        RAW_LEDGER,
        write_batch,
        interval,
        schema=schema,
    )


def stream_drop_resent_lines(
    cells: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate export lines and append the new ones. Cells are compared verbatim, with null treated as ``''``.

    The state store holds a SHA-256 digest of each line, which is much smaller than the line itself.
    """
    lines = cells.select(*schemas.CELL_NAMES).fillna("")
    digest = F.unhex(F.sha2(F.to_json(F.array(*schemas.CELL_NAMES)), 256))
    distinct_lines = (
        lines.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(DISTINCT_LINES, batch_df, batch_part(batch_id))
        merge_earlier_batches(warehouse, DISTINCT_LINES, batch_id)

    return start(
        distinct_lines,
        warehouse,
        DISTINCT_LINES,
        write_batch,
        interval,
        state=LARGE_STATE_SETTINGS,
    )


def stream_latest_documents(
    cells: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the totals and balance check of each document, based on its highest-numbered export.

    Totals are aggregated per document and export. The highest export number takes precedence regardless of arrival
    order, with ties broken by the highest line count.
    """
    document_totals = (
        parse_cells(cells)
        .filter(F.col("document_number") != "")
        .groupBy("document_number", "export_no")
        .agg(F.count("*").alias("line_count"), *side_totals("amount_pln_raw"))
        .withColumn(
            "balanced", F.abs(F.col("total_debit") - F.col("total_credit")) <= TOLERANCE
        )
        .withColumn("revision", F.struct("export_no", "line_count"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(_documents(warehouse), batch_df, batch_id)

    return start(
        document_totals,
        warehouse,
        LATEST_DOCUMENTS,
        write_batch,
        interval,
        "update",
        LARGE_STATE_SETTINGS,
    )


def read_latest_documents(warehouse: Warehouse) -> DataFrame:
    """Read the documents written by :func:`stream_latest_documents`."""
    return _documents(warehouse).read().drop("revision")


def _documents(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse, LATEST_DOCUMENTS, ["document_number"], revision="revision"
    )
