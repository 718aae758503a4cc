"""Accounts payable and accounts receivable aging.

Lines are netted per counterparty, date and document: a positive net is a charge, a negative one a settlement.
Settlements are applied to the oldest charges first (FIFO), so the open amount of the charges older than a given age is
their sum minus all settlements, floored at zero. This avoids matching individual charges to settlements.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldera.conventions import (
    BANK,
    CREDIT_NOTE,
    CUSTOMER_PREFIX,
    CUSTOMER_VAT_PREFIX,
    SALE,
)
from saldera.functions.money import or_zero, positive_part, total
from saldera.functions.periods import month_index, month_start
from saldera.operators.calendar import fill_months
from saldera.reports.payables import latest_invoice_date, supplier_lines
from saldera.staging.ledger import filter_dated
from saldera.storage.scratch import materialize

# Minimum age in days (inclusive) for each age band.
AGE_BANDS = {"open_0_30": 0, "open_31_60": 31, "open_61_90": 61, "open_over_90": 91}


def supplier_documents(lines: DataFrame) -> DataFrame:
    """Aggregate invoices minus payments as ``net`` per supplier account, posting date and document."""
    signed_amount = F.when(F.col("is_invoice"), F.col("amount_pln")).otherwise(
        -F.col("amount_pln")
    )
    documents = supplier_lines(filter_dated(lines)).groupBy(
        "supplier_account", "posting_date", "document_number"
    )
    return documents.agg(F.sum(signed_amount).alias("net"))


def payables_aging(lines: DataFrame) -> DataFrame:
    """Split each unsettled supplier's balance into age bands, as of the latest invoice date."""
    net = F.col("net")
    age = F.datediff("as_of", "posting_date")
    totals = (
        supplier_documents(lines)
        .withColumn("as_of", latest_invoice_date(lines))
        .groupBy("supplier_account", "as_of")
        .agg(
            total(-net, (net < 0) & (age >= 0)).alias("settled"),
            *(
                total(net, (net > 0) & (age >= days)).alias(_charged_column_name(days))
                for days in AGE_BANDS.values()
            ),
        )
    )
    unsettled = totals.filter(F.col(_charged_column_name(0)) != F.col("settled"))
    return unsettled.select(
        "supplier_account",
        "as_of",
        *(amount.alias(name) for name, amount in _age_band_columns().items()),
    )


def customer_movements(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return signed balance movements by ``customer``: net sales and their VAT are added, receipts are subtracted."""
    is_sale = F.col("document_type").isin(SALE, CREDIT_NOTE)
    is_receipt = F.col("document_type") == BANK
    sides = lines.filter(is_sale | is_receipt).unpivot(
        ["document_type", "posting_date", "document_number", "amount_pln", *extra_cols],
        ["debit_account", "credit_account"],
        "side",
        "account",
    )
    is_debit = F.col("side") == "debit_account"
    prefix = (
        F.when(is_sale & is_debit, CUSTOMER_PREFIX)
        .when(is_sale, CUSTOMER_VAT_PREFIX)
        .when(is_receipt & ~is_debit, CUSTOMER_PREFIX)
    )
    return sides.filter(F.col("account").startswith(prefix)).select(
        F.substr("account", F.length(prefix) + 1).alias("customer"),
        "posting_date",
        "document_number",
        is_sale.alias("is_invoice"),
        F.when(is_sale, F.col("amount_pln"))
        .otherwise(-F.col("amount_pln"))
        .alias("amount"),
        *extra_cols,
    )


def receivables_month_end_aging(lines: DataFrame) -> DataFrame:
    """Compute aged receivables across all customers as of every month end.

    A customer's bands are computed only for months with a posting or a charge that changes band. The deltas are summed
    across customers and then accumulated, so a customer's inactive months need no rows.
    """
    movements = customer_movements(filter_dated(lines))
    customer_window = Window.partitionBy("customer").orderBy("month")
    last_month = movements.agg(F.max(month_start("posting_date"))).scalar()
    metrics = {
        **_age_band_columns(),
        "open_customers": (F.col(_charged_column_name(0)) > F.col("settled")).cast(
            "bigint"
        ),
    }
    deltas = (
        _compute_cumulative_totals(movements, settled=0)
        .withColumns(metrics)
        .select(
            "month",
            *(
                (F.col(name) - F.lag(name, default=0).over(customer_window)).alias(name)
                for name in metrics
            ),
        )
    )
    monthly_deltas = deltas.groupBy("month").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    months = fill_months(
        monthly_deltas.filter(F.col("month") <= last_month), "month", until=last_month
    )
    month_window = Window.orderBy("month")
    return months.select(
        F.last_day("month").alias("month_end"),
        *(
            or_zero(F.sum(name).over(month_window)).alias(name)
            for name in (*AGE_BANDS, "overpaid")
        ),
        F.sum("open_customers").over(month_window).alias("open_customers"),
    )


def doubtful_debt_allowance(lines: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Compute the allowance per customer and age band: the open amount at the last month end times ``loss_rate``.

    A band's loss rate is the share of its historical open amounts that was still open ``horizon_months`` later. That
    remainder is derived from the same charge totals and the later settlement totals, so individual charges are never
    matched to settlements.
    """
    movements = customer_movements(filter_dated(lines))
    month = month_index("month")
    as_of = F.last_day(movements.agg(F.max("posting_date")).scalar())
    totals = _compute_cumulative_totals(
        movements, settled=0, settled_later=horizon_months
    ).withColumn("as_of", as_of)
    # Each row of cumulative totals is valid until the customer's next row.
    valid_until = F.coalesce(
        F.lead(month).over(Window.partitionBy("customer").orderBy("month")),
        month_index("as_of") + 1,
    )
    open_cols = _age_band_columns()
    lost_cols = _age_band_columns("settled_later")
    stack_args = (
        arg
        for name in AGE_BANDS
        for arg in (F.lit(name.removeprefix("open_")), open_cols[name], lost_cols[name])
    )
    bands = F.stack(F.lit(len(AGE_BANDS)), *stack_args).alias(
        "age_band", "open_amount", "lost"
    )
    open_balances = materialize(
        totals.filter(month <= month_index("as_of"))
        .withColumn("until", valid_until)
        .select("customer", "as_of", "month", "until", bands)
        .filter(F.col("open_amount") > 0)
    )

    observed_months = (
        F.least("until", month_index("as_of") - horizon_months + 1) - month
    )
    loss, exposure = (
        F.sum(F.col(name) * observed_months).cast("double")
        for name in ("lost", "open_amount")
    )
    # Safe to broadcast: one row per age band.
    loss_rates = F.broadcast(
        open_balances.filter(observed_months > 0)
        .groupBy("age_band")
        .agg((loss / exposure).alias("loss_rate"))
    )
    current_balances = open_balances.filter(F.col("until") > month_index("as_of")).join(
        loss_rates, "age_band", "left"
    )
    return current_balances.select(
        F.concat(F.lit(CUSTOMER_PREFIX), "customer").alias("customer_account"),
        "age_band",
        "as_of",
        "open_amount",
        "loss_rate",
        (F.col("open_amount") * F.col("loss_rate")).alias("allowance"),
    )


def _compute_cumulative_totals(
    movements: DataFrame, **settlement_offsets: int
) -> DataFrame:
    """Compute each customer's cumulative charges and settlements for the months in which any total changes.

    ``settlement_offsets`` maps each settlement column name to the number of months it looks ahead.
    """
    documents = movements.groupBy("customer", "posting_date", "document_number").agg(
        F.sum("amount").alias("net")
    )
    net = F.col("net")
    posting_date = F.col("posting_date")

    def build_event(measure: str, event_date: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"), month_start(event_date).alias("month")
        )

    aging_events = (
        build_event(_charged_column_name(days), F.date_add(posting_date, days))
        for days in AGE_BANDS.values()
    )
    settlement_events = (
        build_event(name, F.add_months(posting_date, -months))
        for name, months in settlement_offsets.items()
    )
    event_array = F.when(net > 0, F.array(*aging_events)).otherwise(
        F.array(*settlement_events)
    )
    events = documents.select(
        "customer", F.abs(net).alias("size"), F.inline(event_array)
    )
    measures = [*settlement_offsets, *map(_charged_column_name, AGE_BANDS.values())]
    agg_exprs = (
        total("size", F.col("measure") == name).alias(name) for name in measures
    )
    monthly = events.groupBy("customer", "month").agg(*agg_exprs)
    customer_window = Window.partitionBy("customer").orderBy("month")
    return monthly.withColumns(
        {name: or_zero(F.sum(name).over(customer_window)) for name in measures}
    )


def _charged_column_name(days: int) -> str:
    """Return the name of the column that sums the charges at least ``days`` old."""
    return f"charged_{days}"


def _age_band_columns(settled_col: str = "settled") -> dict[str, Column]:
    """Build expressions for each band's open amount and ``overpaid`` from the charged and settled totals."""
    cumulative_open = [
        positive_part(F.col(_charged_column_name(days)) - F.col(settled_col))
        for days in AGE_BANDS.values()
    ]
    older_open = [*cumulative_open[1:], F.lit(0)]
    bands = {
        name: or_zero(amount - older)
        for name, amount, older in zip(
            AGE_BANDS, cumulative_open, older_open, strict=True
        )
    }
    return {
        **bands,
        "overpaid": positive_part(F.col(settled_col) - F.col(_charged_column_name(0))),
    }
