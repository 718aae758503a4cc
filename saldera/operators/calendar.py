"""Zero-fill missing periods in monthly or daily totals.

The input has one row per key and period, so window size is bounded by the number of periods, regardless of ledger size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_months(
    totals: DataFrame,
    month_col: str,
    keys: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Zero-fill missing months from each key's first month to its last, or to ``until``."""
    return _fill_missing_periods(
        totals, month_col, keys, until, F.expr("INTERVAL 1 MONTH")
    )


def fill_missing_days(
    totals: DataFrame,
    day_col: str,
    keys: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Zero-fill missing days from each key's first day to its last, or to ``until``."""
    return _fill_missing_periods(totals, day_col, keys, until, F.expr("INTERVAL 1 DAY"))


def _fill_missing_periods(
    totals: DataFrame,
    period_col: str,
    keys: Sequence[str],
    until: Column | None,
    step: Column,
) -> DataFrame:
    measures = [name for name in totals.columns if name not in (*keys, period_col)]
    gap_end = (
        F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col)) - step
    )
    ranges = totals.withColumn(
        "_last", F.coalesce(gap_end, F.col(period_col) if until is None else until)
    )
    periods = ranges.withColumn(
        "_period", F.explode(F.sequence(period_col, "_last", step))
    )
    is_original = F.col("_period") == F.col(period_col)
    filled = (
        F.when(is_original, F.col(name)).otherwise(0).alias(name) for name in measures
    )
    return periods.select(*keys, F.col("_period").alias(period_col), *filled)
