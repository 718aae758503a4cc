"""Consistency checks between related values in the ledger."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldera import conventions as books
from saldera.functions.accounts import is_cash
from saldera.functions.money import round_to_grosz, total
from saldera.functions.periods import YEAR_AND_MONTH
from saldera.functions.tax_ids import normalize_tax_id, tax_id_status
from saldera.operators.hot_keys import detect_hot_keys
from saldera.operators.joins import broadcast_if_small
from saldera.operators.medians import lower_median
from saldera.operators.ordered import OrderedGroups
from saldera.staging.ledger import filter_dated
from saldera.storage.scratch import materialize


def find_vat_rate_mismatches(
    lines: DataFrame,
    rate: Decimal = books.VAT_RATE,
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Return invoices and credit notes whose standard-rate VAT does not match ``rate`` times their net amount."""
    debit = F.col("debit_account")
    credit = F.col("credit_account")
    amount = F.col("amount_pln")
    is_purchase = F.col("document_type") == books.PURCHASE
    is_sales_vat = (debit == books.OUTPUT_VAT_ACCOUNT) & (
        credit != books.EXPORT_VAT_ACCOUNT
    )
    is_vat = F.when(is_purchase, debit == books.INPUT_VAT_ACCOUNT).otherwise(
        is_sales_vat
    )
    is_net = F.when(is_purchase, ~debit.startswith(books.TAX_PREFIX)).otherwise(
        credit == books.OUTPUT_VAT_ACCOUNT
    )
    documents = (
        lines.filter(
            F.col("document_type").isin(books.PURCHASE, books.SALE, books.CREDIT_NOTE)
            & (is_vat | is_net)
        )
        .groupBy("document_number", "document_type")
        .agg(
            total(amount, is_net).alias("net_amount"),
            F.sum(F.when(is_vat, amount)).alias("vat_amount"),
        )
        .withColumn("expected_vat", round_to_grosz(F.col("net_amount") * rate))
    )
    return documents.filter(
        F.abs(F.col("vat_amount") - F.col("expected_vat")) > tolerance
    )


def find_fx_conversion_errors(
    lines: DataFrame, max_deviation: Decimal = Decimal("0.05")
) -> DataFrame:
    """Return lines whose PLN amount is not amount times rate, or whose rate deviates from the currency's daily median."""
    rate_key = ["currency", "document_date"]
    median_rates = materialize(
        lower_median(
            lines.dropna(subset="document_date"), rate_key, "exchange_rate", "day_rate"
        )
    )
    rate = F.col("exchange_rate")
    median_rate = F.col("day_rate")
    expected_pln = F.col("amount_original") * rate
    problem = (
        F.when(expected_pln.isNull(), "missing_input")
        .when(
            F.abs(expected_pln - F.col("amount_pln")) > books.TOLERANCE, "wrong_product"
        )
        .when(
            F.abs(rate - median_rate) > F.abs(median_rate) * max_deviation, "odd_rate"
        )
    )
    output_columns = [
        "document_number",
        "document_date",
        "currency",
        "amount_original",
        rate,
        "amount_pln",
        median_rate,
    ]
    lines_with_median = lines.join(broadcast_if_small(median_rates), rate_key, "left")
    return lines_with_median.select(*output_columns, problem.alias("problem")).dropna(
        subset="problem"
    )


def tax_id_report(lines: DataFrame) -> DataFrame:
    """Return each counterparty tax ID with its validation status, line count and total amount."""
    totals = lines.groupBy("counterparty_nip").agg(
        F.count("*").alias("line_count"), F.sum("amount_pln").alias("total_pln")
    )
    return totals.withColumn(
        "normal_id", normalize_tax_id(F.col("counterparty_nip"))
    ).select(
        "counterparty_nip",
        "normal_id",
        tax_id_status(F.col("normal_id")).alias("status"),
        "line_count",
        "total_pln",
    )


def payroll_reconciliation(lines: DataFrame) -> DataFrame:
    """Return monthly payroll totals and the count of documents whose gross pay differs from deductions plus net pay."""
    debit = F.col("debit_account")
    credit = F.col("credit_account")
    amount = F.col("amount_pln")
    is_clearing_debit = debit == books.WAGES_CLEARING_ACCOUNT
    components = {
        "gross_pay": (debit == books.WAGES_ACCOUNT)
        & (credit == books.WAGES_CLEARING_ACCOUNT),
        "social_insurance": is_clearing_debit
        & (credit == books.SOCIAL_INSURANCE_ACCOUNT),
        "income_tax": is_clearing_debit & (credit == books.INCOME_TAX_ACCOUNT),
        "net_pay": is_clearing_debit & is_cash(credit),
    }
    documents = (
        filter_dated(lines)
        .filter(
            components["gross_pay"]
            | components["social_insurance"]
            | components["income_tax"]
            | components["net_pay"]
        )
        .groupBy(*YEAR_AND_MONTH, "document_number")
        .agg(
            *(
                total(amount, condition).alias(name)
                for name, condition in components.items()
            ),
            total(F.when(is_clearing_debit, -amount).otherwise(amount)).alias(
                "uncleared"
            ),
        )
    )
    return documents.groupBy(*YEAR_AND_MONTH).agg(
        *(total(name).alias(name) for name in (*components, "uncleared")),
        F.count("*").alias("document_count"),
        F.count_if(F.abs("uncleared") > books.TOLERANCE).alias("uncleared_documents"),
    )


def document_number_gaps(raw: DataFrame) -> DataFrame:
    """Return the ranges of missing serial numbers in each document series, which indicate an incomplete export."""
    document_number = F.col("document_number")
    suffix = F.substring_index(document_number, "/", -1)
    serials = raw.filter(
        document_number.contains("/") & suffix.rlike(r"\A[0-9]{1,18}\z")
    ).select(
        F.left(document_number, F.length(document_number) - F.length(suffix) - 1).alias(
            "series"
        ),
        suffix.try_cast("bigint").alias("serial"),
    )
    boundaries = materialize(_find_run_boundaries(serials))
    with_previous = OrderedGroups(
        boundaries, ["series"], ["serial"], detect_hot_keys(boundaries, ["series"])
    ).with_previous()
    serial = F.col("serial")
    previous_serial = F.col("previous.serial")
    return with_previous.filter(
        F.col("starts_run") & (serial - previous_serial > 1)
    ).select(
        "series",
        (previous_serial + 1).alias("first_missing"),
        (serial - 1).alias("last_missing"),
        (serial - previous_serial - 1).alias("missing_count"),
    )


def _find_run_boundaries(serials: DataFrame) -> DataFrame:
    """Return the serials that start or end a consecutive run within their block of 64. Only these can border a gap.

    Each block is shuffled as a single 64-bit bitmap instead of one row per document.
    """
    serial = F.col("serial")
    bitmap = F.col("present")
    offset = F.col("offset")
    serial_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (serial % 64).cast("int")
    )
    blocks = serials.groupBy("series", F.shiftright(serial, 6).alias("block")).agg(
        F.bit_or(serial_bit).alias("present")
    )
    predecessor_mask = F.shiftleft(bitmap, 1)
    successor_mask = F.shiftrightunsigned(bitmap, 1)
    boundary_mask = bitmap.bitwiseAND(
        F.bitwise_not(predecessor_mask.bitwiseAND(successor_mask))
    )
    bit_positions = blocks.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    return bit_positions.filter(F.bit_get(boundary_mask, offset) == 1).select(
        "series",
        (F.col("block") * 64 + offset).alias("serial"),
        (F.bit_get(predecessor_mask, offset) == 0).alias("starts_run"),
    )
