"""VAT reports built from ledger lines that debit the input or output VAT account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldera.conventions import (
    CREDIT_NOTE,
    EXPORT_VAT_ACCOUNT,
    INPUT_VAT_ACCOUNT,
    OUTPUT_VAT_ACCOUNT,
    REVENUE_PREFIX,
    SALE,
)
from saldera.functions.money import (
    or_zero,
    positive_part,
    pro_rata,
    round_to_grosz,
    total,
)
from saldera.functions.periods import YEAR_AND_MONTH, month_start, year_and_month
from saldera.functions.tax_ids import normalize_tax_id, tax_id_status
from saldera.operators.calendar import fill_months
from saldera.operators.joins import lookup_join
from saldera.reports.payables import (
    INVOICE_KEY,
    latest_invoice_date,
    numbered_invoice_lines,
    payment_lines,
    candidate_invoice_refs,
)
from saldera.staging.ledger import filter_dated
from saldera.storage.scratch import materialize

# VAT categories for purchases, domestic sales and zero-rated exports.
INPUT = "input"
OUTPUT = "output"
ZERO_RATED = "output_exp_0_pct"


def vat_lines(lines: DataFrame) -> DataFrame:
    """Filter to VAT lines and add ``vat_category``. Lines that credit the export account are zero-rated."""
    debit = F.col("debit_account")
    debit_category = F.when(debit == INPUT_VAT_ACCOUNT, INPUT).otherwise(OUTPUT)
    category = F.when(
        F.col("credit_account") == EXPORT_VAT_ACCOUNT, ZERO_RATED
    ).otherwise(debit_category)
    return lines.filter(debit.isin(OUTPUT_VAT_ACCOUNT, INPUT_VAT_ACCOUNT)).withColumn(
        "vat_category", category
    )


def input_and_output_vat(amount_col: str = "amount_pln") -> list[Column]:
    """Return aggregate expressions for ``input_vat`` and ``output_vat``, which includes zero-rated exports."""
    is_input = F.col("vat_category") == INPUT
    return [
        total(amount_col, is_input).alias("input_vat"),
        total(amount_col, ~is_input).alias("output_vat"),
    ]


def vat_gap() -> Column:
    """Return the absolute difference between the ``input_vat`` and ``output_vat`` columns."""
    return or_zero(F.abs(F.col("input_vat") - F.col("output_vat")))


def vat_summary(lines: DataFrame, copies: str | None = None) -> DataFrame:
    """Sum VAT per month number and category across years, without rounding.

    ``document_count`` counts lines. For pre-aggregated input, ``copies`` names the column with each row's line count.
    """
    line_count = F.sum(copies) if copies else F.count("*")
    return (
        vat_lines(lines)
        .groupBy("posting_month_num", "vat_category")
        .agg(F.sum("amount_pln").alias("total_vat"), line_count.alias("document_count"))
    )


def vat_register(lines: DataFrame) -> DataFrame:
    """Sum VAT per document, date and category, with the counterparty, to support the summary and the tax return."""
    return (
        vat_lines(lines)
        .groupBy("document_number", "posting_date", "vat_category")
        .agg(
            F.max("invoice_number").alias("invoice_number"),
            F.max("counterparty_nip").alias("counterparty_nip"),
            F.bool_or("is_correction").alias("is_correction"),
            F.sum("amount_pln").alias("vat_amount"),
            F.count("*").alias("line_count"),
        )
    )


def vat_settlement(lines: DataFrame) -> DataFrame:
    """Calculate the VAT payable for each calendar month, carrying forward excess input VAT.

    The carry-forward needs no recursion: it equals the cumulative surplus of input over output VAT minus its running
    minimum (capped at zero), because each new minimum corresponds to a payment to the tax office.
    """
    monthly = (
        vat_lines(filter_dated(lines))
        .groupBy(month_start("posting_date").alias("month"))
        .agg(*input_and_output_vat())
    )
    month_window = Window.orderBy("month")
    surplus = F.col("input_vat") - F.col("output_vat")
    cumulative = fill_months(monthly, "month").withColumn(
        "running", or_zero(F.sum(surplus).over(month_window))
    )
    running_min = F.least(F.min("running").over(month_window), F.lit(0))
    carried_in = or_zero(F.lag("carried_out").over(month_window))
    return cumulative.withColumn(
        "carried_out", or_zero(F.col("running") - running_min)
    ).select(
        *year_and_month("month"),
        "input_vat",
        "output_vat",
        carried_in.alias("carried_in"),
        positive_part(-surplus - carried_in).alias("vat_payable"),
        "carried_out",
    )


def zero_rated_sales(lines: DataFrame) -> DataFrame:
    """Sum net export sales per month and customer tax id, for filing with the VAT return.

    Zero-rating applies only to customers with a foreign tax id, so rows with any other ``id_status`` need review.
    """
    debit = F.col("debit_account")
    credit = F.col("credit_account")
    is_export = (credit == EXPORT_VAT_ACCOUNT) & debit.startswith(REVENUE_PREFIX)
    return (
        filter_dated(lines)
        .filter(F.col("document_type").isin(SALE, CREDIT_NOTE) & is_export)
        .groupBy(
            *YEAR_AND_MONTH,
            normalize_tax_id(F.col("counterparty_nip")).alias("normal_id"),
        )
        .agg(
            F.sum("amount_pln").alias("net_sales"),
            F.count_distinct("document_number").alias("document_count"),
        )
        .withColumn("id_status", tax_id_status(F.col("normal_id")))
    )


def unpaid_input_vat(lines: DataFrame, max_days: int = 120) -> DataFrame:
    """Calculate the input VAT to repay on the portion of each purchase invoice still unpaid after ``max_days``.

    The default is a 30-day payment term plus the 90 days allowed by the bad-debt rule. Only invoices overdue as of the
    latest invoice date in the ledger are included. Payments are allocated pro rata to the invoices they reference.
    """
    gross = F.col("invoice_amount")
    paid = F.col("paid_in_time")
    invoices = materialize(
        numbered_invoice_lines(lines)
        .groupBy(*INVOICE_KEY)
        .agg(
            F.min("posting_date").alias("invoice_date"),
            F.date_add(F.min("posting_date"), max_days + 1).alias("overdue_on"),
            total("amount_pln").alias("invoice_amount"),
            total("amount_pln", F.col("debit_account") == INPUT_VAT_ACCOUNT).alias(
                "input_vat"
            ),
        )
        .filter(gross > 0)
    )
    payment_key = ["supplier_account", "posting_date", "wording"]
    payment_refs = (
        payment_lines(filter_dated(lines))
        .groupBy(
            "supplier_account",
            "posting_date",
            F.sort_array(F.array_remove(candidate_invoice_refs(), "")).alias("quoted"),
        )
        .agg(F.sum("amount_pln").alias("amount"))
        .withColumn("wording", F.xxhash64("quoted"))
        .select(*payment_key, "amount", F.explode("quoted").alias("invoice_ref"))
    )
    # The window partition size is bounded by the number of words in the payment description.
    allocated_amount = pro_rata(
        F.col("amount"), gross, F.sum(gross).over(Window.partitionBy(*payment_key))
    )
    allocations = lookup_join(payment_refs, invoices, INVOICE_KEY).withColumn(
        "share", allocated_amount
    )
    on_time_allocations = allocations.filter(
        F.col("posting_date") < F.col("overdue_on")
    )
    return (
        invoices.filter(
            (F.col("input_vat") > 0)
            & (F.col("overdue_on") <= latest_invoice_date(lines))
        )
        .join(
            on_time_allocations.groupBy(*INVOICE_KEY).agg(F.sum("share").alias("paid")),
            INVOICE_KEY,
            "left",
        )
        .select(
            *invoices.columns,
            F.least(positive_part(F.col("paid")), gross).alias("paid_in_time"),
        )
        .withColumn(
            "vat_to_repay",
            round_to_grosz(pro_rata(F.col("input_vat"), gross - paid, gross)),
        )
        .filter(F.col("vat_to_repay") > 0)
    )
