"""Upserts of exports into a persisted ledger table keyed by document number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.history.changes import list_export_numbers
from saldera.schemas import RAW_NAMES
from saldera.storage.keyed import KeyedTable
from saldera.storage.warehouse import Warehouse

MERGED_LEDGER = "history.ledger"
UNNUMBERED_QUARANTINE = "quarantine.unnumbered_lines"


def get_merged_ledger(warehouse: Warehouse) -> KeyedTable:
    """Return the merged ledger table, which holds each document's lines from its highest ``source_export``."""
    return KeyedTable(
        warehouse, MERGED_LEDGER, ["document_number"], revision="source_export"
    )


def initialize_ledger(warehouse: Warehouse, raw: DataFrame) -> None:
    """Load ``raw`` as export 0, unless the ledger is already initialized."""
    get_merged_ledger(warehouse).upsert(_with_source_export(raw, 0), 0)


def merge_export(warehouse: Warehouse, lines: DataFrame, export_no: int) -> bool:
    """Upsert an export's documents and quarantine lines without a document number.

    The merge is atomic and idempotent: an export that was already merged is skipped and False is returned.
    A late-arriving export never overwrites a higher-numbered one.
    """
    if export_no < 1:
        raise ValueError(f"Exports are numbered from 1, not {export_no}")
    ledger = get_merged_ledger(warehouse)
    if ledger.holds(export_no):
        return False
    is_unnumbered = F.col("document_number") == ""
    warehouse.append(
        UNNUMBERED_QUARANTINE, lines.filter(is_unnumbered), f"export-{export_no}"
    )
    return ledger.upsert(
        _with_source_export(lines.filter(~is_unnumbered), export_no), export_no
    )


def merge_exports(warehouse: Warehouse, exports: DataFrame) -> list[int]:
    """Merge pending exports in ascending order and return their export numbers."""
    return [
        export_no
        for export_no in list_export_numbers(exports)
        if merge_export(
            warehouse, exports.filter(F.col("export_no") == export_no), export_no
        )
    ]


def _with_source_export(lines: DataFrame, export_no: int) -> DataFrame:
    return lines.select(*RAW_NAMES, F.lit(export_no).alias("source_export"))
