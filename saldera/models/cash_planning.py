"""Cash planning forecasts based on medians, which minimise absolute error and are robust to outliers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.conventions import BANK
from saldera.functions.money import or_zero
from saldera.operators.joins import lookup_join
from saldera.reports.cash import cash_sides
from saldera.reports.payables import INVOICE_KEY, payables_by_reference
from saldera.storage.scratch import materialize

_SERIES_KEYS = ["account", "direction"]
_WEEKS_PER_YEAR = 52
_YEAR = timedelta(weeks=_WEEKS_PER_YEAR)


def predict_payment_delay(
    lines: DataFrame, cutoff: date, prior_weight: float = 0.1
) -> DataFrame:
    """Predict the days from posting to first payment for each invoice posted on or after ``cutoff``.

    Trains on invoices posted and paid before ``cutoff``. Payment terms vary by supplier, so the prediction is the
    supplier's median delay, shrunk towards a prior: the median of all supplier medians, weighted as ``prior_weight``
    additional invoices. Unseen suppliers fall back to the prior.
    """
    invoice_date = F.col("invoice_date")
    payment_date = F.col("first_payment_date")
    delay = F.datediff(payment_date, invoice_date)
    invoices = materialize(
        payables_by_reference(lines).select(*INVOICE_KEY, invoice_date, payment_date)
    )
    supplier_stats = materialize(
        invoices.filter((invoice_date < cutoff) & (payment_date < cutoff)).groupBy(
            "supplier_account"
        )
        # Delays are whole days, so the exact median's buffer is bounded at one counter per calendar day.
        .agg(F.median(delay).alias("usual"), F.count("*").alias("seen"))
    )
    prior_delay = supplier_stats.agg(F.median("usual")).scalar()
    invoice_count = F.col("seen")
    smoothed_delay = (F.col("usual") * invoice_count + prior_delay * prior_weight) / (
        invoice_count + prior_weight
    )
    return lookup_join(
        invoices.filter(invoice_date >= cutoff),
        supplier_stats,
        ["supplier_account"],
        "left",
    ).select(
        *INVOICE_KEY,
        invoice_date,
        delay.alias("actual_days"),
        F.coalesce(smoothed_delay, prior_delay).alias("predicted_days"),
    )


def daily_bank_flows(lines: DataFrame) -> DataFrame:
    """Aggregate bank statements into a total ``amount`` and ``lines`` count per cash account, ``direction`` and day."""
    direction = (
        F.when(F.col("is_debit"), "inflow").otherwise("outflow").alias("direction")
    )
    return (
        cash_sides(lines.filter(F.col("document_type") == BANK))
        .groupBy("account", direction, F.col("posting_date").alias("day"))
        .agg(F.sum("amount_pln").alias("amount"), F.count("*").alias("lines"))
    )


def forecast_daily_cash(lines: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Forecast each bank account's daily inflow and outflow from ``first_day`` to ``last_day`` using earlier data.

    The forecast is the median for that weekday over the last 52 weeks, counting days without activity as zero, times a
    seasonality and growth factor: activity in the same period a year ago relative to the 52 weeks before that period.
    ``actual`` is the posted amount.
    """
    flows = materialize(daily_bank_flows(lines))
    day = F.col("day")
    history = flows.filter(day < first_day)
    amounts = F.collect_list(F.col("amount").cast("double"))
    padded_amounts = F.sort_array(
        F.concat(amounts, F.array_repeat(F.lit(0.0), _WEEKS_PER_YEAR - F.size(amounts)))
    )
    weekday_medians = (
        history.filter(day >= first_day - _YEAR)
        .groupBy(*_SERIES_KEYS, F.weekday(day).alias("weekday"))
        .agg(
            (
                (
                    padded_amounts[_WEEKS_PER_YEAR // 2 - 1]
                    + padded_amounts[_WEEKS_PER_YEAR // 2]
                )
                / 2
            ).alias("usual")
        )
    )
    date_spine = (
        history.groupBy(*_SERIES_KEYS)
        .agg(_season_factor(first_day, last_day).alias("factor"))
        .withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
        .withColumn("weekday", F.weekday(day))
    )
    return (
        date_spine.join(weekday_medians, [*_SERIES_KEYS, "weekday"], "left")
        .join(flows, [*_SERIES_KEYS, "day"], "left")
        .select(
            *_SERIES_KEYS,
            day.alias("forecast_date"),
            or_zero(F.col("amount")).alias("actual"),
            F.greatest(F.col("usual") * F.col("factor"), F.lit(0.0)).alias("forecast"),
        )
    )


def _season_factor(first_day: date, last_day: date, prior_weight: int = 200) -> Column:
    """Return an aggregate expression for the seasonality factor.

    Uses line counts because they vary less than amounts. The factor is smoothed towards 1 for sparse series and is
    exactly 1 for series with less than two years of history.
    """
    day, line_count = F.col("day"), F.col("lines")
    start = first_day - _YEAR
    end = min(last_day - _YEAR, first_day - timedelta(days=1))
    season_count = F.sum(F.when(day.between(start, end), line_count).otherwise(0))
    baseline_count = F.sum(
        F.when((day >= start - _YEAR) & (day < start), line_count).otherwise(0)
    )
    expected_count = baseline_count * ((end - start).days + 1) / _YEAR.days
    return F.when(
        F.min(day) <= start - _YEAR,
        (season_count + prior_weight) / (expected_count + prior_weight),
    ).otherwise(1.0)
