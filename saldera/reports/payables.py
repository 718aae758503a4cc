"""Accounts payable reports.

Invoice lines are purchase lines that credit a supplier account; payment lines are bank lines that debit one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.conventions import BANK, PAYABLES_PREFIX, PURCHASE
from saldera.functions.money import or_zero, total
from saldera.functions.text import words
from saldera.operators.joins import tiled_join
from saldera.staging.ledger import filter_dated
from saldera.storage.scratch import materialize

PAID = "paid"
OUTSTANDING = "outstanding"
INVOICE_KEY = ["supplier_account", "invoice_ref"]


def _is_invoice() -> Column:
    return (F.col("document_type") == PURCHASE) & F.col("credit_account").startswith(
        PAYABLES_PREFIX
    )


def _is_payment() -> Column:
    return (F.col("document_type") == BANK) & F.col("debit_account").startswith(
        PAYABLES_PREFIX
    )


def invoice_lines(lines: DataFrame) -> DataFrame:
    """Filter to invoice lines and add ``supplier_account``."""
    return lines.filter(_is_invoice()).withColumn(
        "supplier_account", F.col("credit_account")
    )


def payment_lines(lines: DataFrame) -> DataFrame:
    """Filter to payment lines and add ``supplier_account``."""
    return lines.filter(_is_payment()).withColumn(
        "supplier_account", F.col("debit_account")
    )


def supplier_lines(lines: DataFrame) -> DataFrame:
    """Filter to invoice and payment lines in a single scan and add ``supplier_account`` and ``is_invoice``."""
    is_invoice = _is_invoice()
    account = F.when(is_invoice, F.col("credit_account")).otherwise(
        F.col("debit_account")
    )
    return lines.filter(is_invoice | _is_payment()).withColumns(
        {"supplier_account": account, "is_invoice": is_invoice}
    )


def latest_invoice_date(lines: DataFrame) -> Column:
    """Return the latest invoice date, used as the as-of date for aging unpaid invoices.

    It comes from the ledger rather than the system clock, so reruns are deterministic.
    """
    return invoice_lines(lines).agg(F.max("posting_date")).scalar()


def payment_status(payment_date: Column) -> Column:
    """Return ``OUTSTANDING`` if the payment date is null, otherwise ``PAID``."""
    return F.when(payment_date.isNull(), OUTSTANDING).otherwise(PAID)


def _payment_status_columns(payment_date: Column, as_of: Column) -> dict[str, Column]:
    end_date = F.coalesce(payment_date, as_of)
    return {
        "payment_status": payment_status(payment_date),
        "days_outstanding": F.datediff(end_date, "invoice_date"),
    }


def accounts_payable(lines: DataFrame) -> DataFrame:
    """Left join each invoice line to every payment on its supplier account.

    The account is the only join key, so ``days_outstanding`` can be negative and amounts must not be summed over this
    table. Use :func:`payables_by_supplier` for balances and :func:`payables_by_reference` for per-invoice status.
    """
    invoices = invoice_lines(lines).select(
        "document_number",
        "invoice_number",
        F.col("posting_date").alias("invoice_date"),
        "counterparty_name",
        "counterparty_nip",
        F.col("amount_pln").alias("invoice_amount_pln"),
        "credit_account",
        "currency",
    )
    payments = payment_lines(lines).select(
        F.col("supplier_account").alias("credit_account"),
        F.col("posting_date").alias("payment_date"),
        F.col("amount_pln").alias("payment_amount_pln"),
    )
    count_cols = ["supplier_account", "invoice_lines", "payment_lines"]
    suppliers = materialize(
        payables_by_supplier(lines).select(*count_cols, "last_invoice_date")
    )
    row_counts = suppliers.select(*count_cols).toDF(
        "credit_account", "left_rows", "right_rows"
    )
    pairs = tiled_join(invoices, payments, ["credit_account"], "left", row_counts)
    return pairs.select(
        *invoices.columns, "payment_date", "payment_amount_pln"
    ).withColumns(
        _payment_status_columns(
            F.col("payment_date"), suppliers.agg(F.max("last_invoice_date")).scalar()
        )
    )


def payable_status_counts(lines: DataFrame) -> DataFrame:
    """Compute the ``row_count`` of :func:`accounts_payable` per ``payment_status`` in one scan, without the join.

    ``document_number`` is only a presence flag (``''`` or null), which is all the report's checks need.
    """
    is_invoice = F.col("is_invoice")
    is_numbered = F.col("document_number").isNotNull()
    is_dated = F.col("posting_date").isNotNull()
    suppliers = (
        supplier_lines(lines)
        .groupBy("supplier_account")
        .agg(
            F.count_if(is_invoice & is_numbered).alias("numbered"),
            F.count_if(is_invoice & ~is_numbered).alias("unnumbered"),
            F.count_if(~is_invoice & is_dated).alias(PAID),
            F.when(F.bool_and(is_invoice), 1)
            .otherwise(F.count_if(~is_invoice & ~is_dated))
            .alias(OUTSTANDING),
        )
    )
    by_status = suppliers.unpivot(
        ["numbered", "unnumbered"], [PAID, OUTSTANDING], "payment_status", "partners"
    )
    invoice_counts = F.stack(
        F.lit(2), F.lit(""), "numbered", F.lit(None), "unnumbered"
    ).alias("document_number", "invoices")
    row_counts = by_status.select("*", invoice_counts).withColumn(
        "row_count", F.col("invoices") * F.col("partners")
    )
    return row_counts.filter(F.col("row_count") > 0).select(
        "document_number", "payment_status", "row_count"
    )


def payables_by_supplier(lines: DataFrame) -> DataFrame:
    """Aggregate invoiced, paid and outstanding amounts per supplier, counting every line once.

    ``mean_days`` is the mean lag over all invoice line and payment pairs, computed as the mean payment date minus the
    mean invoice date.
    """
    is_invoice = F.col("is_invoice")
    is_payment = ~F.col("is_invoice")
    invoice_date, payment_date = (
        F.when(condition, F.col("posting_date"))
        for condition in (is_invoice, is_payment)
    )
    invoiced = total("amount_pln", is_invoice)
    paid = total("amount_pln", is_payment)
    return (
        supplier_lines(lines)
        .groupBy("supplier_account")
        .agg(
            F.count_if(is_invoice).alias("invoice_lines"),
            F.count_if(is_payment).alias("payment_lines"),
            invoiced.alias("invoiced"),
            paid.alias("paid"),
            or_zero(invoiced - paid).alias("balance"),
            F.max(invoice_date).alias("last_invoice_date"),
            F.max(payment_date).alias("last_payment_date"),
            (F.avg(F.unix_date(payment_date)) - F.avg(F.unix_date(invoice_date))).alias(
                "mean_days"
            ),
        )
    )


def invoice_ref() -> Column:
    """Normalise the invoice number (trim and uppercase) for payment matching."""
    return F.upper(F.trim("invoice_number"))


def candidate_invoice_refs() -> Column:
    """Return a payment line's distinct candidate invoice references: its invoice number and description tokens."""
    return F.array_union(words(F.upper("description")), F.array(invoice_ref()))


def numbered_invoice_lines(lines: DataFrame) -> DataFrame:
    """Return dated invoice lines with a non-empty ``invoice_ref``."""
    return (
        invoice_lines(filter_dated(lines))
        .withColumn("invoice_ref", invoice_ref())
        .filter(F.trim("invoice_number") != "")
    )


def payables_by_reference(lines: DataFrame) -> DataFrame:
    """Derive each invoice's status from the payments on its supplier account that reference its number."""
    invoices = (
        numbered_invoice_lines(lines)
        .groupBy(*INVOICE_KEY)
        .agg(
            F.min("posting_date").alias("invoice_date"),
            F.sum("amount_pln").alias("invoice_amount"),
        )
    )
    payment_refs = (
        payment_lines(filter_dated(lines))
        .withColumn("invoice_ref", F.explode(candidate_invoice_refs()))
        .groupBy(*INVOICE_KEY)
        .agg(
            F.count("*").alias("payment_count"),
            F.min("posting_date").alias("first_payment_date"),
        )
    )
    matched = invoices.join(payment_refs, INVOICE_KEY, "left").fillna(
        0, "payment_count"
    )
    return matched.withColumns(
        _payment_status_columns(F.col("first_payment_date"), latest_invoice_date(lines))
    )
