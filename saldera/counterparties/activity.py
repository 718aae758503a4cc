"""Approximate distinct counts and heavy hitters for counterparties. Mergeable sketches avoid shuffling all ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldera.conventions import PURCHASE, SALE
from saldera.functions.periods import month_index, month_start, year_and_month
from saldera.staging.ledger import filter_dated

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
REGISTER_BITS = 14


def approx_active_counterparties(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers and suppliers per month and over the 12-month window ending with that month."""
    side = F.when(F.col("document_type") == SALE, "customer").otherwise("supplier")
    monthly_sketches = (
        _filter_lines_with_tax_id(lines)
        .filter(F.col("document_type").isin(SALE, PURCHASE))
        .groupBy(side.alias("side"), month_start("posting_date").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("counterparty_nip", REGISTER_BITS).alias("sketch"),
        )
    )
    trailing_year = (
        Window.partitionBy("side").orderBy(month_index("month")).rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "side",
        *year_and_month("month"),
        "line_count",
        F.hll_sketch_estimate("sketch").alias("active_month"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_year)).alias(
            "active_12m"
        ),
    )


def approx_frequent_counterparties(
    lines: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Estimate counts for all tax ids on at least ``min_share`` of a year's lines, excluding any below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. This one is sized for an error
    below a quarter of ``min_share``, so a cutoff at three quarters of it guarantees both bounds.
    """
    cutoff = 0.75 * min_share
    num_counters = round(16 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("counterparty_nip"),
        F.lit(round(2 / min_share)),
        F.lit(num_counters),
    )
    yearly_top_k = (
        _filter_lines_with_tax_id(lines)
        .groupBy("posting_year")
        .agg(top_k.alias("leaders"), F.count("*").alias("year_lines"))
    )
    estimates = yearly_top_k.select(
        "posting_year",
        F.inline("leaders").alias("counterparty_nip", "estimated_lines"),
        "year_lines",
    )
    return estimates.filter(F.col("estimated_lines") >= F.col("year_lines") * cutoff)


def _filter_lines_with_tax_id(lines: DataFrame) -> DataFrame:
    return filter_dated(lines).filter(F.col("counterparty_nip") != "")
