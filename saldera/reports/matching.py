"""Matching of supplier payments to invoices by amount alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera.functions.money import to_scaled_integer
from saldera.operators.joins import lookup_join
from saldera.operators.subset_sums import find_smallest_subsets
from saldera.reports.payables import supplier_lines
from saldera.staging.ledger import filter_dated
from saldera.storage.scratch import materialize


def match_payments_by_amount(lines: DataFrame, max_age_days: int = 120) -> DataFrame:
    """For each payment, find the smallest sets of one to three recent invoices of its supplier that sum to it exactly.

    Payments are matched independently, so one invoice may match several payments. Invoice document numbers are listed
    only when exactly one set matches.
    """
    documents = materialize(
        supplier_lines(filter_dated(lines))
        .groupBy(
            F.col("supplier_account").alias("group"),
            "is_invoice",
            "posting_date",
            "document_number",
        )
        .agg(F.sum("amount_pln").alias("amount_pln"))
        .filter(F.col("amount_pln") > 0)
        .withColumns(
            {
                "day": F.unix_date("posting_date"),
                "amount": to_scaled_integer("amount_pln"),
            }
        )
    )
    invoices = documents.filter("is_invoice")
    payments = documents.filter(~F.col("is_invoice"))
    matches = find_smallest_subsets(payments, invoices, max_age_days)
    join_keys = ["group", "day", "amount"]

    # Explodes to at most three invoices per payment.
    subset_items = matches.filter(F.col("set_count") == 1).select(
        F.struct(*join_keys).alias("payment"), "group", F.inline("parts")
    )
    document_numbers = F.array_join(
        F.sort_array(F.collect_list("document_number")), "|"
    ).alias("invoice_documents")
    matched_invoices = (
        lookup_join(invoices, subset_items, join_keys)
        .groupBy(*(f"payment.{name}" for name in join_keys))
        .agg(document_numbers)
    )
    return lookup_join(
        payments, matches.join(matched_invoices, join_keys, "left"), join_keys, "left"
    ).select(
        F.col("group").alias("supplier_account"),
        F.col("posting_date").alias("payment_date"),
        F.col("document_number").alias("payment_document"),
        F.col("amount_pln").alias("payment_amount"),
        "set_size",
        F.coalesce("set_count", F.lit(0)).alias("match_count"),
        "invoice_documents",
    )
