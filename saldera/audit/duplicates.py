"""Duplicate invoice and payment detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.functions.text import keep_alphanumeric
from saldera.operators.hot_keys import detect_hot_keys
from saldera.operators.joins import lookup_join, semi_join
from saldera.operators.ordered import OrderedGroups
from saldera.reports.payables import invoice_lines, payment_lines
from saldera.staging.ledger import filter_dated
from saldera.storage.scratch import materialize


def find_duplicate_invoices(lines: DataFrame) -> DataFrame:
    """Find supplier invoices rebooked under another document number. Invoice matching ignores case and punctuation."""
    key_cols = ["supplier_account", "invoice_key"]
    bookings = materialize(
        invoice_lines(lines)
        .withColumn("invoice_key", keep_alphanumeric(F.upper("invoice_number")))
        .groupBy(*key_cols, "document_number")
        .agg(
            F.min("posting_date").alias("posting_date"),
            F.sum("amount_pln").alias("booked_pln"),
        )
        .filter(F.col("booked_pln") > 0)
    ).filter(F.col("invoice_key") != "")
    duplicates = semi_join(
        bookings,
        bookings.groupBy(*key_cols)
        .count()
        .filter(F.col("count") > 1)
        .select(*key_cols),
    )
    nulls_last_key = F.struct(
        F.col("posting_date").isNull(), "posting_date", "document_number", "booked_pln"
    )
    with_original = lookup_join(
        duplicates,
        duplicates.groupBy(*key_cols).agg(F.min(nulls_last_key).alias("original")),
        key_cols,
    )
    return with_original.filter(
        F.col("document_number") != F.col("original.document_number")
    ).select(
        *bookings.columns,
        F.col("original.document_number").alias("original_document"),
        (F.col("booked_pln") == F.col("original.booked_pln")).alias("same_amount"),
    )


def find_duplicate_payments(lines: DataFrame, within_days: int = 14) -> DataFrame:
    """Find payments made at most ``within_days`` after the previous one with the same supplier, currency and amount."""
    key_cols = ["supplier_account", "currency", "amount_original"]
    order_cols = ["payment_date", "document_number"]
    positive_lines = payment_lines(filter_dated(lines)).filter(
        F.col("amount_original") > 0
    )
    payments = (
        positive_lines.withColumnRenamed("posting_date", "payment_date")
        .select(*key_cols, *order_cols)
        .distinct()
    )
    with_previous = OrderedGroups(
        payments, key_cols, order_cols, detect_hot_keys(positive_lines, key_cols)
    ).with_previous()
    days_apart = F.datediff("payment_date", "previous.payment_date")
    return with_previous.filter(days_apart <= within_days).select(
        *key_cols,
        *order_cols,
        F.col("previous.document_number").alias("previous_document"),
        days_apart.alias("days_apart"),
    )
