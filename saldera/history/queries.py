"""Job entry points for processing the ledger and its incremental exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldera.history import changes
from saldera.history.merged_ledger import (
    merge_export,
    merge_exports,
    get_merged_ledger,
    initialize_ledger,
)
from saldera.history.restatement import restate_pl, read_restatements
from saldera.sources.tables import (
    Source,
    read_later_exports,
    read_table,
    get_target_warehouse,
)
from saldera.storage.scratch import materialize


def dedupe_ledger_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate ledger lines on all 17 columns and count the copies of each.

    Overlapping exports produce duplicates that every report would otherwise double-count.
    """
    return changes.dedupe_ledger_lines(read_table(spark, source, "raw_ledger"))


def upsert_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert all incremental exports into the merged ledger and return it.

    A resent document replaces all its earlier lines. The oldest newly merged export is then replayed to simulate a
    retry, which is a no-op.
    """
    warehouse, (raw, exports) = get_target_warehouse(
        spark, source
    ), _read_ledger_and_exports(spark, source)
    # Each merge rereads the exports, so materialize them to parse their values only once.
    exports = materialize(exports)
    initialize_ledger(warehouse, raw)
    if merged := merge_exports(warehouse, exports):
        merge_export(
            warehouse, exports.filter(F.col("export_no") == merged[0]), merged[0]
        )
    return get_merged_ledger(warehouse).read()


def document_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild the document history table (SCD Type 2), with one row per version of a document's postings.

    A version is valid from the export that introduced it until the one that changed it. Unchanged resends are ignored.
    """
    versions = changes.document_versions(*_read_ledger_and_exports(spark, source))
    return get_target_warehouse(spark, source).replace(
        "history.document_versions", versions
    )


def export_line_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the originally loaded postings of each resent document with its latest delivery.

    Returns one row per added or removed posting, as an audit trail of changes to booked documents.
    """
    return changes.export_line_changes(*_read_ledger_and_exports(spark, source))


def restate_pl_after_exports(spark: SparkSession, source: Source) -> DataFrame:
    """Apply each export to the monthly revenue and cost table and return the restatement log.

    Returns one row per export and restated month, so consumers of the previous figures can be notified.
    """
    warehouse = get_target_warehouse(spark, source)
    chart = read_table(spark, source, "chart_of_accounts")
    restate_pl(warehouse, *_read_ledger_and_exports(spark, source), chart)
    return read_restatements(warehouse)


def _read_ledger_and_exports(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "raw_ledger"), read_later_exports(spark, source)
