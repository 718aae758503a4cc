"""Detect supplier account activity that often indicates a bypassed control."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldera.conventions import BANK, PAYABLES_PREFIX
from saldera.functions.money import total
from saldera.reports.payables import invoice_lines
from saldera.staging.ledger import explode_account_sides, filter_dated


def find_split_purchases(
    lines: DataFrame, limit: Decimal = Decimal(15000)
) -> DataFrame:
    """Find weeks in which a supplier's invoices of at most ``limit`` together exceed it, suggesting a split order.

    Weeks start on Monday. The default is the gross amount above which Polish law restricts how an invoice may be paid.
    """
    posting_date = F.col("posting_date")
    gross = F.col("gross")
    key_cols = ["supplier_account", "week_start"]
    invoices = (
        invoice_lines(filter_dated(lines))
        .withColumn("week_start", F.date_sub(posting_date, F.weekday(posting_date)))
        .groupBy(*key_cols, "document_number")
        .agg(F.sum("amount_pln").alias("gross"))
    )
    return (
        invoices.filter((gross > 0) & (gross <= limit))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("invoice_count"),
            F.max(gross).alias("largest_pln"),
            total(gross).alias("total_pln"),
        )
        .filter(F.col("total_pln") > limit)
    )


def dormant_supplier_payments(lines: DataFrame, idle_days: int = 180) -> DataFrame:
    """Return daily payment totals for suppliers whose account had no activity of any kind for over ``idle_days``."""
    is_payment = (F.col("document_type") == BANK) & F.col("is_debit")
    daily_activity = (
        explode_account_sides(filter_dated(lines), "document_type", "posting_date")
        .filter(F.col("account").startswith(PAYABLES_PREFIX))
        .groupBy(
            F.col("account").alias("supplier_account"),
            F.col("posting_date").alias("payment_date"),
        )
        .agg(total("amount_pln", is_payment).alias("paid_pln"))
    )
    # One row per supplier and day, so window partition size is bounded by the number of days.
    previous_date = F.lag("payment_date").over(
        Window.partitionBy("supplier_account").orderBy("payment_date")
    )
    return (
        daily_activity.withColumn("last_active", previous_date)
        .withColumn("days_idle", F.datediff("payment_date", "last_active"))
        .filter((F.col("paid_pln") > 0) & (F.col("days_idle") > idle_days))
    )
