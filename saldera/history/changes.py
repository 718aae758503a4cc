"""Ledger deduplication and change detection between deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldera.functions.money import total
from saldera.operators.joins import broadcast_if_small
from saldera.schemas import RAW_NAMES
from saldera.storage.scratch import materialize

# Columns tracked for document versioning. Changing only a description does not create a new version.
CONTENT_COLUMNS = (
    "posting_date_raw",
    "debit_account",
    "credit_account",
    "amount_pln_raw",
)


def dedupe_ledger_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate ledger lines, adding each line's occurrence count as ``copies``."""
    return raw.groupBy(*RAW_NAMES).agg(F.count("*").alias("copies"))


def list_export_numbers(exports: DataFrame) -> list[int]:
    """Return the distinct export numbers in ascending order."""
    return sorted(
        row.export_no for row in exports.select("export_no").distinct().collect()
    )


def union_raw_and_exports(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Union ``raw`` (as ``export_no`` 0) with the export lines that have a document number."""
    numbered = exports.filter(F.col("document_number") != "")
    return raw.select(F.lit(0).alias("export_no"), *RAW_NAMES).union(
        numbered.select("export_no", *RAW_NAMES)
    )


def document_versions(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 document history, starting a new version whenever a delivery changes the postings."""
    lines = union_raw_and_exports(raw, exports).filter(F.col("document_number") != "")
    deliveries = lines.groupBy("document_number", "export_no").agg(
        _fingerprint().alias("content"),
        F.count("*").alias("line_count"),
        total("amount_pln_raw").alias("total_pln"),
    )
    # After aggregation, each document has at most one row per export.
    window = Window.partitionBy("document_number").orderBy("export_no")
    flagged = deliveries.withColumn(
        "is_new", ~F.lag("content").over(window).eqNullSafe(F.col("content"))
    )
    return flagged.filter("is_new").select(
        "document_number",
        F.row_number().over(window).alias("version_no"),
        F.col("export_no").alias("from_export"),
        F.lead("export_no").over(window).alias("to_export"),
        "line_count",
        "total_pln",
    )


def export_line_changes(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the postings added or removed in each resent document's latest delivery, compared with ``raw``."""
    doc_key = "document_number"
    export_no = F.col("export_no")
    latest_exports = (
        exports.filter(F.col(doc_key) != "")
        .groupBy(doc_key)
        .agg(F.max(export_no).alias("latest"))
    )
    resent_docs = materialize(
        latest_exports.join(raw.select(doc_key).distinct(), doc_key, "left_semi")
    )
    count_before = F.count_if(export_no == 0)
    count_after = F.count_if(export_no == F.col("latest"))
    return (
        union_raw_and_exports(raw, exports)
        .join(broadcast_if_small(resent_docs), doc_key)
        .groupBy(
            doc_key,
            F.col("posting_date_raw").cast("date").alias("posting_date"),
            "debit_account",
            "credit_account",
            F.col("amount_pln_raw").alias("amount_pln"),
        )
        .agg(
            F.when(count_after > count_before, "added")
            .otherwise("removed")
            .alias("change"),
            count_before.alias("copies_before"),
            count_after.alias("copies_after"),
        )
        .filter(F.col("copies_before") != F.col("copies_after"))
    )


def _fingerprint() -> Column:
    """Aggregate any number of postings into a 128-bit multiset hash.

    Summed hashes are order-independent but sensitive to duplicates. ``xxhash64`` skips nulls, so null flags are added.
    """
    hash_inputs = [
        *CONTENT_COLUMNS,
        *(F.col(name).isNull() for name in CONTENT_COLUMNS),
    ]
    return F.array(
        *(
            F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast(DecimalType(20, 0)))
            for seed in (1, 2)
        )
    )
