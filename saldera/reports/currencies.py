"""Exchange differences: unrealised on open balances, realised on paid invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.conventions import FOREIGN_CURRENCIES, PAYABLES_PREFIX, RECEIVABLES_PREFIX
from saldera.functions.accounts import is_cash
from saldera.functions.money import convert_currency, round_to_grosz, total
from saldera.functions.periods import YEAR_AND_MONTH
from saldera.operators.joins import lookup_join
from saldera.operators.medians import lower_median
from saldera.reports.payables import (
    INVOICE_KEY,
    numbered_invoice_lines,
    payment_lines,
    candidate_invoice_refs,
)
from saldera.schemas import TOTAL
from saldera.staging.ledger import explode_account_sides, filter_dated


def foreign_currency_lines(lines: DataFrame) -> DataFrame:
    """Return dated lines in a known foreign currency with a non-null original amount."""
    return filter_dated(lines).filter(
        F.col("currency").isin(*FOREIGN_CURRENCIES)
        & F.col("amount_original").isNotNull()
    )


def closing_rates(lines: DataFrame) -> DataFrame:
    """Return each foreign currency's median rate on its latest posting date. The median is robust to mistyped rates."""
    lines_with_rate = foreign_currency_lines(lines).filter(F.col("exchange_rate") > 0)
    latest_dates = lines_with_rate.groupBy("currency").agg(
        F.max("posting_date").alias("posting_date")
    )
    # Safe to broadcast: one row per foreign currency.
    closing_lines = lines_with_rate.join(
        F.broadcast(latest_dates), ["currency", "posting_date"], "left_semi"
    )
    return lower_median(closing_lines, ["currency"], "exchange_rate", "closing_rate")


def fx_revaluation(lines: DataFrame) -> DataFrame:
    """Return foreign-currency balances of cash, customer and supplier accounts, as booked and at the closing rate."""
    account = F.col("account")
    is_monetary = (
        is_cash(account)
        | account.startswith(RECEIVABLES_PREFIX)
        | account.startswith(PAYABLES_PREFIX)
    )

    def sum_signed(amount_col: str) -> Column:
        return total(
            F.when(F.col("is_debit"), F.col(amount_col)).otherwise(-F.col(amount_col))
        )

    balances = (
        explode_account_sides(
            foreign_currency_lines(lines), "currency", "amount_original"
        )
        .filter(is_monetary)
        .groupBy("account", "currency")
        .agg(
            sum_signed("amount_original").alias("balance_original"),
            sum_signed("amount_pln").alias("balance_pln"),
        )
    )
    revalued = round_to_grosz(
        convert_currency(F.col("balance_original"), F.col("closing_rate"))
    )
    # Safe to broadcast: one row per foreign currency.
    return balances.join(F.broadcast(closing_rates(lines)), "currency", "left").select(
        *balances.columns,
        "closing_rate",
        revalued.alias("revalued_pln"),
        (revalued - F.col("balance_pln")).cast(TOTAL).alias("difference"),
    )


def realised_fx_differences(lines: DataFrame) -> DataFrame:
    """Compute monthly FX gains and losses on payments that reference exactly one invoice, against its booked rate."""
    rate_exprs = (
        F.max(F.when(F.col("currency") == currency, F.col("exchange_rate")))
        for currency in FOREIGN_CURRENCIES
    )
    invoices = (
        numbered_invoice_lines(lines)
        .groupBy(*INVOICE_KEY)
        .agg(F.array(*rate_exprs).alias("booked_rates"))
    )

    # Lines have no primary key. Rows equal on these columns are interchangeable, so evaluate them once and count them.
    payment_cols = [
        "supplier_account",
        *YEAR_AND_MONTH,
        "currency",
        "amount_original",
        "exchange_rate",
        "wording",
    ]
    payment_refs = (
        payment_lines(foreign_currency_lines(lines))
        .filter(F.col("exchange_rate").isNotNull())
        .withColumn("wording", F.concat(F.sha2("description", 256), "invoice_number"))
        .select(*payment_cols, F.explode(candidate_invoice_refs()).alias("invoice_ref"))
    )
    currency_index = F.array_position(
        F.lit(list(FOREIGN_CURRENCIES)), F.col("currency")
    ).cast("int")
    matched_payments = (
        lookup_join(payment_refs, invoices, INVOICE_KEY)
        .groupBy(*payment_cols)
        .agg(
            (F.min("invoice_ref") == F.max("invoice_ref")).alias("names_one"),
            F.max(F.element_at("booked_rates", currency_index)).alias("booked_rate"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("names_one") & F.col("booked_rate").isNotNull())
    )
    difference = round_to_grosz(
        F.col("amount_original") * (F.col("booked_rate") - F.col("exchange_rate"))
    ) * F.col("copies")
    return matched_payments.groupBy(*YEAR_AND_MONTH, "currency").agg(
        F.sum("copies").alias("payment_count"),
        round_to_grosz(total(difference, difference > 0)).alias("gain"),
        round_to_grosz(total(-difference, difference < 0)).alias("loss"),
    )
