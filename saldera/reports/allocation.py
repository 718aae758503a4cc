"""FIFO allocation of payments to supplier invoices, the legal default when a payment references no invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.functions.money import or_zero, positive_part
from saldera.operators.hot_keys import detect_hot_keys
from saldera.operators.ordered import OrderedGroups
from saldera.reports.aging import supplier_documents
from saldera.reports.payables import supplier_lines
from saldera.schemas import TOTAL


def payables_oldest_first(lines: DataFrame) -> DataFrame:
    """Allocate each supplier's payments and cancellations to its charges, oldest first, splitting where needed.

    Running totals map charges to consecutive intervals, and likewise settlements. An allocation is the overlap of a
    charge interval and a settlement interval. Every overlap begins at the start of one of the two, so a single sweep
    over the interval starts finds them all without a pairwise comparison.
    """
    partition_cols = ["supplier_account"]
    order_cols = ["posting_date", "document_number"]
    net, is_charge = F.col("net"), F.col("is_charge")
    hot_keys = detect_hot_keys(supplier_lines(lines), partition_cols)
    documents = (
        supplier_documents(lines).filter(net != 0).withColumn("is_charge", net > 0)
    )
    running_totals = OrderedGroups(
        documents, partition_cols, order_cols, hot_keys
    ).running_totals(charged=positive_part(net), settled=positive_part(-net))
    end = or_zero(F.when(is_charge, F.col("charged")).otherwise(F.col("settled")))
    intervals = running_totals.select(
        *partition_cols,
        *order_cols,
        is_charge,
        (end - F.abs(net)).alias("start"),
        end.alias("end")
    )

    document_struct = F.struct(*order_cols, "end")
    forward_filled = OrderedGroups(
        intervals, partition_cols, ["start", "is_charge"], hot_keys
    ).carry_forward(
        charge=F.when(is_charge, document_struct),
        settlement=F.when(~is_charge, document_struct),
    )
    overlap = F.least("charge.end", "settlement.end") - F.col("start")
    return forward_filled.filter(
        F.col("charge").isNotNull() & F.col("settlement").isNotNull() & (overlap > 0)
    ).select(
        "supplier_account",
        F.col("charge.posting_date").alias("charge_date"),
        F.col("charge.document_number").alias("charge_document"),
        F.col("settlement.posting_date").alias("settlement_date"),
        F.col("settlement.document_number").alias("settlement_document"),
        overlap.cast(TOTAL).alias("allocated"),
        F.datediff("settlement.posting_date", "charge.posting_date").alias(
            "days_to_settle"
        ),
    )
